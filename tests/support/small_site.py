"""A synthetic site dataset small enough to calculate the expected reports by hand."""

from datetime import datetime, timedelta

from tests.support.sites import table

START = datetime(2020, 1, 1)
LOAD_DATE = datetime(2024, 5, 6, 7, 8, 9)


def at_minute(minutes: float) -> datetime:
    return START + timedelta(minutes=minutes)


SMALL_SITE = {
    "qa_users": table(
        "id displayname location",
        (1, " Ann ", "Oslo"),
        (2, "Bo", None),
        (3, "Cy", None),
        (-1, "Community", None),
    ),
    "qa_posts": table(
        "id owneruserid score viewcount answercount tags creationdate",
        (10, 1, 5, 100, 2, "<a><b>", START),
        (11, 2, 3, 30, 1, "<a>", START),
        (12, 1, -1, None, None, None, START),
        (13, 99, 0, 7, 0, "<c++><a>", START),
        (14, None, 2, None, None, None, START),
    ),
    "qa_comments": table(
        "id postid userid creationdate text",
        (1, 10, 2, at_minute(1), "x"),
        (2, 10, 2, at_minute(2), "xx"),
        (103, 10, 2, at_minute(3), " xxx "),
        (104, 10, 2, at_minute(4), "xxxx"),
        (105, 12, 2, at_minute(5), "x" * 700),
        (106, 11, 3, at_minute(10), None),
        (107, 999, 3, at_minute(1), "orphan"),
    ),
    "qa_badges": table(
        "id userid name", (1, 1, "Teacher"), (2, 99, "Student"), (3, -1, None)
    ),
    "qa_votes": table("id postid userid", (1, 10, None), (2, 10, 2), (3, 999, 1)),
    "qa_tags": table("id tagname", (1, "a"), (2, "b"), (3, "c++"), (4, "unused")),
    "qa_post_links": table(
        "id postid relatedpostid", (1, 10, 11), (2, 10, 11), (3, 11, 10), (4, 10, 999)
    ),
}

ROW_COUNTS = {
    **{
        f"{table_type}_{entity}": count
        for table_type in ("hub", "sat")
        for entity, count in dict(
            user=4, post=5, comment=7, badge=3, vote=3, tag=4
        ).items()
    },
    "link_post_user": 3,
    "link_post_comment": 6,
    "link_user_badge": 2,
    "link_user_vote": 2,
    "link_post_vote": 2,
    "link_post_post": 2,
}
