"""Schemas of the site's seven exports."""

from dataclasses import dataclass
from datetime import datetime

from qavault.functions.text import MISSING_MARKERS

NUMBER = "bigint"
TEXT = "string"
TIMESTAMP = "timestamp_ntz"

# Snapshot date of the full export, used as the default date for jobs.
EXPORT_DATE = datetime(2024, 1, 1)

# The site's codes in posttypeid, votetypeid and linktypeid.
QUESTION, ANSWER = 1, 2
UP_VOTE, DOWN_VOTE, FAVORITE_VOTE = 2, 3, 5
DUPLICATE_LINK = 3


@dataclass(frozen=True)
class Field:
    """A column definition for an export or a vault table.

    A file without a ``required`` column cannot be loaded, though the column's values may be null.
    ``misspelling`` is an alternative header used for the column in the source files.
    """

    header: str
    type: str
    max_length: int | None = None
    required: bool = False
    misspelling: str | None = None
    nullable: bool = True

    @property
    def name(self) -> str:
        """The column's name in every DataFrame."""
        return self.header.lower()

    @property
    def delivered_header(self) -> str:
        """The header as it usually appears in the source files."""
        return self.misspelling or self.header


@dataclass(frozen=True)
class Export:
    """The schema and load options of one source export.

    It arrives as CSV under ``file_name`` or as the Parquet table ``table``; updates to its rows
    arrive in ``updates_table``. Missing text is stored as ``text_fill``. A malformed date
    fails the load if ``strict_dates`` is set and becomes null otherwise.
    """

    file_name: str
    table: str
    fields: tuple[Field, ...]
    updates_table: str | None = None
    text_fill: str = ""
    strict_dates: bool = True
    markers: tuple[str, ...] = MISSING_MARKERS

    def pick(self, *names: str) -> tuple[Field, ...]:
        """Return the fields with these column names, in the order given."""
        by_name = {field.name: field for field in self.fields}
        return tuple(by_name[name] for name in names)

    @property
    def required_headers(self) -> list[str]:
        """The headers that every file must have, in ascending order."""
        return sorted(field.header for field in self.fields if field.required)

    @property
    def header_repairs(self) -> dict[str, str]:
        """A mapping from each misspelled header to its correct spelling."""
        return {
            field.misspelling: field.header
            for field in self.fields
            if field.misspelling
        }


_ID = Field("Id", NUMBER, required=True)

USERS = Export(
    "users.csv",
    "qa_users",
    (
        _ID,
        Field("Reputation", NUMBER),
        Field("CreationDate", TIMESTAMP, required=True),
        Field("DisplayName", TEXT, 40),
        Field("LastAccessDate", TIMESTAMP, required=True),
        Field("WebsiteUrl", TEXT, 200),
        Field("Location", TEXT, 100),
        Field("AboutMe", TEXT, 800),
        Field("Views", NUMBER),
        Field("UpVotes", NUMBER),
        Field("DownVotes", NUMBER),
        Field("AccountId", NUMBER),
        Field("ProfileImageUrl", TEXT, 200),
        Field("EmailHash", TEXT, 32),
    ),
    updates_table="qa_user_updates",
    text_fill="0",
)

POSTS = Export(
    "posts.csv",
    "qa_posts",
    (
        _ID,
        Field("PostTypeId", NUMBER),
        Field("AcceptedAnswerId", NUMBER, required=True),
        Field("CreationDate", TIMESTAMP, misspelling="CreaionDate"),
        Field("Score", NUMBER),
        Field("ViewCount", NUMBER, required=True),
        Field("Body", TEXT, required=True),
        Field("OwnerUserId", NUMBER, required=True),
        Field("LastActivityDate", TIMESTAMP, misspelling="LasActivityDate"),
        Field("Title", TEXT, 250, required=True),
        Field("Tags", TEXT, 250, required=True),
        Field("AnswerCount", NUMBER, required=True),
        Field("CommentCount", NUMBER),
        Field("FavoriteCount", NUMBER, required=True),
        Field("LastEditorUserId", NUMBER, required=True),
        Field("LastEditDate", TIMESTAMP),
        Field("CommunityOwnedDate", TIMESTAMP),
        Field("ParentId", NUMBER),
        Field("ClosedDate", TIMESTAMP),
        Field("OwnerDisplayName", TEXT, required=True),
        Field("LastEditorDisplayName", TEXT, required=True),
    ),
    updates_table="qa_post_updates",
    strict_dates=False,
)

COMMENTS = Export(
    "comments.csv",
    "qa_comments",
    (
        _ID,
        Field("PostId", NUMBER, required=True),
        Field("Score", NUMBER),
        Field("Text", TEXT, 600, required=True),
        Field("CreationDate", TIMESTAMP, required=True),
        Field("UserId", NUMBER),
        Field("UserDisplayName", TEXT, 30, required=True),
    ),
    updates_table="qa_comment_updates",
)

VOTES = Export(
    "votes.csv",
    "qa_votes",
    (
        _ID,
        Field("PostId", NUMBER, required=True),
        Field("VoteTypeId", NUMBER),
        Field("CreationDate", TIMESTAMP, required=True),
        Field("UserId", NUMBER, required=True),
        Field("BountyAmount", NUMBER),
    ),
)

BADGES = Export(
    "badges.csv",
    "qa_badges",
    (
        _ID,
        Field("UserId", NUMBER, required=True),
        Field("Name", TEXT, 50, required=True),
        Field("Date", TIMESTAMP, required=True),
    ),
)

TAGS = Export(
    "tags.csv",
    "qa_tags",
    (
        _ID,
        Field("TagName", TEXT, 35, required=True),
        Field("Count", NUMBER, required=True),
        Field("ExcerptPostId", NUMBER, required=True),
        Field("WikiPostId", NUMBER, required=True),
    ),
)

POST_LINKS = Export(
    "postLinks.csv",
    "qa_post_links",
    (
        _ID,
        Field("CreationDate", TIMESTAMP),
        Field("PostId", NUMBER, required=True),
        Field("RelatedPostId", NUMBER, required=True),
        Field("LinkTypeId", NUMBER),
    ),
    strict_dates=False,
)

EXPORTS = (USERS, POSTS, COMMENTS, VOTES, BADGES, TAGS, POST_LINKS)
