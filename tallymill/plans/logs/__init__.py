"""Log warehouse: build user activity, tables and reports from notebook hub container logs."""
