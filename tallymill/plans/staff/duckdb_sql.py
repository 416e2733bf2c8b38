"""DuckDB reference SQL for the staff queries, run on views named after the input tables."""

_TEACHER_POSITIONS = "SELECT id, unnest(employments).position AS position FROM teachers"
_NAME_WORDS = r"[lower(word) FOR word IN regexp_extract_all(full_name, '[\pL\p{Nd}]+')]"

NAME_MATCHES = f"""
    SELECT id, full_name FROM teachers WHERE list_has_any({_NAME_WORDS}, ['вельмаров', 'дорвецкий'])
"""

NAME_COUNTS = "SELECT full_name, count(*) AS documents FROM teachers GROUP BY full_name"

SORTED_BY_NAME = """
    SELECT row_number() OVER (ORDER BY full_name DESC NULLS LAST, id) AS seq, id, full_name
    FROM teachers
"""

POSITION_COUNTS = f"""
    SELECT position, count(*) AS employments,
        row_number() OVER (ORDER BY count(*) DESC, position)::INT AS rank
    FROM ({_TEACHER_POSITIONS}) GROUP BY position
"""

TEACHERS_WITH_COURSES = """
    SELECT id, full_name, employments, coalesce(related_courses, []) AS related_courses
    FROM teachers LEFT JOIN (
        SELECT id, list(
            {id: id, full_name: full_name, course: course}
            ORDER BY course NULLS FIRST, full_name NULLS FIRST
        ) AS related_courses
        FROM courses GROUP BY id
    ) USING (id)
"""

COURSE_PAGES = f"""
    SELECT id, full_name, employments, page,
        related_courses[20 * page - 19:20 * page] AS related_courses
    FROM (
        SELECT *, unnest(generate_series(1, greatest(1, (len(related_courses) + 19) // 20))) AS page
        FROM ({TEACHERS_WITH_COURSES})
    )
"""

COURSES_FOR_NAME = f"""
    SELECT * FROM ({TEACHERS_WITH_COURSES}) WHERE list_contains({_NAME_WORDS}, 'вельмаров')
"""

POSITION_COURSE_LOAD = f"""
    SELECT position, count(DISTINCT h.id) AS holders, count(DISTINCT c.id) AS teaching_holders,
        count(c.id) AS courses
    FROM (SELECT DISTINCT * FROM ({_TEACHER_POSITIONS})) h LEFT JOIN courses c ON c.id = h.id
    GROUP BY position
"""

BUSIEST_SLOTS = """
    SELECT row_number() OVER (ORDER BY count(*) DESC, time_interval_string)::INT AS rank,
        time_interval_string, count(*) AS entries
    FROM timetable GROUP BY time_interval_string QUALIFY rank <= 5
"""
