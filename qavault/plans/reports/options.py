"""Options shared by several reports."""

import enum

DEFAULT_LIMIT = 10


class Credit(enum.Enum):
    """The user that a report attributes a comment to."""

    POST_OWNER = (
        "post_owner"  # Used by the dashboard; does not require a link to authors.
    )
    AUTHOR = "author"  # Requires link_user_comment when reading a stored vault.


class Clock(enum.Enum):
    """The timestamp column used to compute response times."""

    CREATED = "creationdate"
    LOADED = "load_date"  # Reflects load timing rather than user behavior.
