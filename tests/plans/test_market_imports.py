"""Tests for market file imports. All listings and quotes are synthetic."""

import pytest

from tallymill.plans.markets import archive
from tests.support import assert_same_rows


def test_listing_columns_are_matched_by_header_name(spark, tmp_path):
    csv_dir = tmp_path / "csv"
    csv_dir.mkdir()
    reordered_csv = (
        '\ufeffMarket Cap,Industry,Sector,Country,Ticker\r\n1.5,"I,\n""i""", S ,,A\r\n'
    )
    (csv_dir / "a.csv").write_bytes(reordered_csv.encode())
    (csv_dir / "b.csv").write_text("Note,Ticker,Market Cap\nx,Ticker,NaN\n")
    expected_listing = ("A", " S ", 'I,\n"i"', None, 1.5)
    assert_same_rows(
        archive.read_markets(spark, str(csv_dir / "a.csv")), [expected_listing]
    )
    with pytest.raises(Exception, match="has no column Sector"):
        archive.read_markets(spark, str(csv_dir))
    imported_df = archive.import_markets(spark, str(csv_dir), str(tmp_path / "out"))
    assert_same_rows(
        imported_df, [expected_listing, ("Ticker", None, None, None, None)]
    )
    schema_diff_df = spark.read.parquet(str(tmp_path / "out/columns")).drop("file")
    assert_same_rows(
        schema_diff_df, [((), ()), (("Sector", "Industry", "Country"), ("Note",))]
    )


def test_reimported_dataset_overwrites_only_its_own_rows(spark, table, tmp_path):
    def write_and_import(pattern, datasets):
        for name, symbols in datasets.items():
            quotes_df = table(
                "option_quotes", [{"base_symbol": symbol} for symbol in symbols]
            )
            quotes_df.write.parquet(f"{tmp_path}/in/{name}", mode="overwrite")
        return archive.import_datasets(
            spark, f"{tmp_path}/in", pattern, f"{tmp_path}/archive"
        )

    assert write_and_import(
        "q_*", {"q_1": "AA", "q_2": "B", "q_2 %": "C", "Q_3": "D"}
    ) == ["q_1", "q_2", "q_2 %"]
    assert write_and_import("q_2*", {"q_2": "E", "q_2 %": ""}) == ["q_2", "q_2 %"]
    assert write_and_import("q_?", {}) == []
    archived_df = archive.read_imported(spark, f"{tmp_path}/archive").select(
        "dataset", "base_symbol"
    )
    assert_same_rows(archived_df, [("q_1", "A"), ("q_1", "A"), ("q_2", "E")])
