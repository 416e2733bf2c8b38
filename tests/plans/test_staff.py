from tallymill.plans.staff import teachers
from tests.support import assert_same_rows


def test_reloading_same_file_rejects_all_documents_as_duplicates(spark, tmp_path):
    source = tmp_path / "staff.json"
    path = str(tmp_path / "collection")
    source.write_text('[{"id": 1, "employments": []},\n {"id": 2}, {"id": 2}]')
    for rejections in ((0, 1), (1, 3)):
        stored_df = teachers.with_rejection_counts(
            teachers.load_teachers(spark, str(source), path)
        )
        assert_same_rows(
            stored_df, [(1, None, (), rejections[0]), (2, None, None, rejections[1])]
        )


def test_pagination_returns_each_course_once_in_order(table):
    staff = table("teachers", [(1, "busy", None), (2, "idle", None)])
    courses = table("courses", [(1, None, title) for title in "cabaa"])
    pages = teachers.with_course_pages(staff, courses, page_size=2)
    assert_same_rows(
        pages.select("id", "page", "related_courses.course"),
        [(1, 1, ("a", "a")), (1, 2, ("a", "b")), (1, 3, ("c",)), (2, 1, ())],
    )
