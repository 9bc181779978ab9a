"""Data Vault model for a question-and-answer site: six hubs, six satellites and seven links."""

from qavault.model.exports import (
    BADGES,
    COMMENTS,
    POST_LINKS,
    POSTS,
    TAGS,
    USERS,
    VOTES,
    Export,
)
from qavault.model.vault import LinkEnd, Feed, Hub, Link, Satellite, ZeroKeyPolicy

HUB_USER = Hub("user")
HUB_POST = Hub("post")
HUB_COMMENT = Hub("comment")
HUB_VOTE = Hub("vote")
HUB_BADGE = Hub("badge")
HUB_TAG = Hub("tag")

SAT_USER = Satellite(
    HUB_USER,
    USERS.pick(
        "reputation",
        "displayname",
        "lastaccessdate",
        "websiteurl",
        "location",
        "aboutme",
        "views",
        "upvotes",
        "downvotes",
        "accountid",
        "profileimageurl",
        "emailhash",
    ),
)
SAT_POST = Satellite(
    HUB_POST,
    POSTS.pick(
        "creationdate",
        "posttypeid",
        "score",
        "viewcount",
        "body",
        "title",
        "tags",
        "answercount",
        "commentcount",
        "favoritecount",
        "owneruserid",
    ),
)
SAT_COMMENT = Satellite(
    HUB_COMMENT, COMMENTS.pick("creationdate", "score", "text", "userdisplayname")
)
SAT_VOTE = Satellite(HUB_VOTE, VOTES.pick("votetypeid", "bountyamount"))
SAT_BADGE = Satellite(HUB_BADGE, BADGES.pick("name"))
SAT_TAG = Satellite(
    HUB_TAG, TAGS.pick("tagname", "count", "excerptpostid", "wikipostid")
)

LINK_POST_USER = Link(
    LinkEnd(HUB_POST, "id"), LinkEnd(HUB_USER, "owneruserid", ZeroKeyPolicy.NOBODY)
)
LINK_POST_COMMENT = Link(
    LinkEnd(HUB_POST, "postid", ZeroKeyPolicy.NOBODY), LinkEnd(HUB_COMMENT, "id")
)
LINK_USER_BADGE = Link(
    LinkEnd(HUB_USER, "userid", ZeroKeyPolicy.NOBODY), LinkEnd(HUB_BADGE, "id")
)
LINK_USER_VOTE = Link(
    LinkEnd(HUB_USER, "userid", ZeroKeyPolicy.NOBODY), LinkEnd(HUB_VOTE, "id")
)
# Despite its name, post_vote_hk holds the post's hub key, which all votes on a post share.
LINK_POST_VOTE = Link(
    LinkEnd(HUB_POST, "postid", ZeroKeyPolicy.FILLS_NULL, "post_vote_hk"),
    LinkEnd(HUB_VOTE, "id"),
    keyed=False,
)
LINK_POST_POST = Link(
    LinkEnd(HUB_POST, "postid", ZeroKeyPolicy.FILLS_NULL, "source_post_hk"),
    LinkEnd(HUB_POST, "relatedpostid", ZeroKeyPolicy.FILLS_NULL, "target_post_hk"),
)
# No export contains these pairs; a separate job derives them from the posts' tag lists.
LINK_POST_TAG = Link(
    LinkEnd(HUB_POST, HUB_POST.business_key), LinkEnd(HUB_TAG, HUB_TAG.business_key)
)
# An optional twentieth table, for reports that attribute comments to their authors.
LINK_USER_COMMENT = Link(
    LinkEnd(HUB_USER, "userid", ZeroKeyPolicy.NOBODY), LinkEnd(HUB_COMMENT, "id")
)


def _build_feed(export: Export, satellite: Satellite, *links: Link) -> Feed:
    return Feed(export.file_name, satellite.hub, satellite, links, export=export)


USER_FEED = _build_feed(USERS, SAT_USER)
POST_FEED = _build_feed(POSTS, SAT_POST, LINK_POST_USER)
COMMENT_FEED = _build_feed(COMMENTS, SAT_COMMENT, LINK_POST_COMMENT)
VOTE_FEED = _build_feed(VOTES, SAT_VOTE, LINK_USER_VOTE, LINK_POST_VOTE)
BADGE_FEED = _build_feed(BADGES, SAT_BADGE, LINK_USER_BADGE)
TAG_FEED = _build_feed(TAGS, SAT_TAG)
POST_LINK_FEED = Feed(POST_LINKS.file_name, links=(LINK_POST_POST,), export=POST_LINKS)
AUTHORED_COMMENT_FEED = COMMENT_FEED.with_links(LINK_POST_COMMENT, LINK_USER_COMMENT)

# In dependency order: each feed follows the feeds whose hubs its links reference.
FEEDS = (
    USER_FEED,
    POST_FEED,
    COMMENT_FEED,
    VOTE_FEED,
    BADGE_FEED,
    TAG_FEED,
    POST_LINK_FEED,
)
UPDATED_FEEDS = tuple(feed for feed in FEEDS if feed.export.updates_table)

VAULT_TABLES = (*(table for feed in FEEDS for table in feed.tables), LINK_POST_TAG)
