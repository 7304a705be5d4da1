"""Declarative definitions of the supported feeds. To add a feed, add an entry to `FEEDS`."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from jobstrata.functions.json_values import variant_at_path

# The only multi-company feed: it has a single endpoint, ignores board tokens and is paginated.
AGGREGATOR = "arbeitnow"
NEXT_LINK_PATH = "$.links.next"


@dataclass(frozen=True)
class Feed:
    """A feed's URL template and the JSON paths to a page's postings and to each posting's common fields."""

    address: str
    postings: str
    fields: Mapping[str, str]


# Public endpoints and JSON path field mappings for the four feeds.
FEEDS = {
    "greenhouse": Feed(
        address="https://boards-api.greenhouse.io/v1/boards/{token}/jobs?content=true",
        postings="$.jobs",
        fields={
            "id": "$.id",
            "company": "$.company_name",
            "title": "$.title",
            "location": "$.location.name",
            "remote_hint": "$.location.name",
            "html": "$.content",
            "url": "$.absolute_url",
            "updated": "$.updated_at",
            "published": "$.first_published",
            "department": "$.departments[0].name",
        },
    ),
    "lever": Feed(
        address="https://api.lever.co/v0/postings/{token}?mode=json",
        postings="$",
        fields={
            "id": "$.id",
            "title": "$.text",
            "location": "$.categories.location",
            "work_mode": "$.workplaceType",
            "remote_hint": "$.categories.location",
            "other_remote_hint": "$.categories.commitment",
            "plain_text": "$.descriptionPlain",
            "html": "$.description",
            "url": "$.hostedUrl",
            "other_url": "$.applyUrl",
            "epoch_millis": "$.createdAt",
            "department": "$.categories.team",
            "employment_type": "$.categories.commitment",
        },
    ),
    "ashby": Feed(
        address="https://api.ashbyhq.com/posting-api/job-board/{token}?includeCompensation=true",
        postings="$.jobs",
        fields={
            "id": "$.id",
            "title": "$.title",
            "location": "$.location",
            "remote_flag": "$.isRemote",
            "plain_text": "$.descriptionPlain",
            "html": "$.descriptionHtml",
            "url": "$.jobUrl",
            "other_url": "$.applyUrl",
            "published": "$.publishedAt",
            "department": "$.department",
            "employment_type": "$.employmentType",
            "pay_components": "$.compensation.components",
        },
    ),
    AGGREGATOR: Feed(
        address="https://www.arbeitnow.com/api/job-board-api",
        postings="$.data",
        fields={
            "id": "$.slug",
            "company": "$.company_name",
            "title": "$.title",
            "location": "$.location",
            "remote_flag": "$.remote",
            "html": "$.description",
            "url": "$.url",
            "epoch_seconds": "$.created_at",
            "department": "$.tags[0]",
            "employment_type": "$.job_types[0]",
        },
    ),
}


def lookup_by_source(values: Mapping[str, Column]) -> Column:
    """Return the value mapped to the row's `source`, or null for an unmapped source."""
    (source, value), *remaining = values.items()
    source_column = F.col("source")
    case_expr = F.when(source_column == source, value)
    for source, value in remaining:
        case_expr = case_expr.when(source_column == source, value)
    return case_expr


def feed_field(posting: Column | str, field: str) -> Column:
    """Extract a common field from a posting as a variant, using the JSON path for the row's source."""
    return lookup_by_source(
        {
            source: variant_at_path(posting, FEEDS[source].fields[field])
            for source in sources_with_field(field)
        }
    )


def sources_with_field(field: str) -> list[str]:
    """Return the sources that define a mapping for `field`."""
    return [source for source, feed in FEEDS.items() if field in feed.fields]


def board_token(token_column: str) -> Column:
    """Return a board's storage key: its token, or the source name for the aggregator."""
    return F.when(F.col("source") == AGGREGATOR, AGGREGATOR).otherwise(
        F.col(token_column)
    )
