"""Route messages to mail feeds by subject.

A feed is configured as a *search*: a ``search_id`` and a literal ``subject_to_search``. The
``takes_all`` option selects all matching messages instead of only the latest, and ``banner_rows``
is the number of rows above a workbook's header. Missing options are inferred from the search text.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    contains,
    desc,
    explode,
    flatten,
    from_json,
    inline,
    lit,
    lower,
    sequence,
    struct,
    transform,
    when,
)
from pyspark.sql.types import ArrayType

from crossfoot.operators.columns import union_all
from crossfoot.operators.lookups import collect_if_small
from crossfoot.operators.ordering import add_running_sums
from crossfoot.sources.mailbox import with_headers
from crossfoot.workspace import materialize

# Messages with this subject are incremental; in other feeds the latest message is a full snapshot.
SETTLEMENT_SUBJECT = "Custom Settlement Recon Report"
# If the subject contains this marker, attached workbooks have a title row above the header.
BANNER_SUBJECT_MARKER = "SFL"

_SEARCH_COLUMNS = ("search_id", "subject_to_search", "takes_all", "banner_rows")
_PREFIX_LENGTH = 8


def default_banner_rows(subject: Column) -> Column:
    """Infer the number of rows above a workbook's header from the subject."""
    return when(subject.contains(BANNER_SUBJECT_MARKER), 1).otherwise(0)


def with_default_options(searches: DataFrame) -> DataFrame:
    """Apply defaults for ``takes_all`` and ``banner_rows`` where they are missing or null."""
    search_text = col("subject_to_search")
    defaults = {
        "takes_all": search_text.contains(SETTLEMENT_SUBJECT),
        "banner_rows": default_banner_rows(search_text),
    }
    return searches.withColumns(
        {
            name: coalesce(name, default) if name in searches.columns else default
            for name, default in defaults.items()
        }
    )


def filter_by_subject(messages: DataFrame, search_text: str) -> DataFrame:
    """Return the messages whose subject contains ``search_text`` (case-sensitive)."""
    return with_headers(messages).filter(col("subject").contains(search_text))


def _to_array_literal(searches: DataFrame, search_rows: list[Row]) -> Column:
    """Encode a small list of collected searches as an array literal to match messages against."""
    searches_json = json.dumps([search.asDict() for search in search_rows])
    return from_json(lit(searches_json), ArrayType(searches.schema))


def match_searches(
    messages: DataFrame, searches: DataFrame, ignore_case: bool = False
) -> DataFrame:
    """Return one row per matching message and search, with its options and ``exact_case``."""
    return match_subjects(with_headers(messages), searches, ignore_case)


def match_subjects(
    messages: DataFrame, searches: DataFrame, ignore_case: bool = False
) -> DataFrame:
    """Like ``match_searches``, but for messages that already have a ``subject`` column."""
    searches = with_default_options(searches).select(*_SEARCH_COLUMNS)
    messages = messages.filter("subject IS NOT NULL")
    fold_case = lower if ignore_case else lambda column: column
    subject = col("subject")
    search_text = col("subject_to_search")

    def is_hit(substring: Column) -> Column:
        return fold_case(subject).contains(fold_case(substring))

    if search_rows := collect_if_small(searches):
        matches = F.filter(
            _to_array_literal(searches, search_rows),
            lambda s: is_hit(s["subject_to_search"]),
        )
        hits = messages.select("*", inline(matches))
    else:
        hits = _join_on_prefix(
            messages, fold_case(subject), searches, fold_case(search_text)
        ).filter(is_hit(search_text))
    return hits.withColumn("exact_case", subject.contains(search_text))


def _join_on_prefix(
    messages: DataFrame, subject: Column, searches: DataFrame, search_text: Column
) -> DataFrame:
    """Equi-join a large search table to messages whose subject contains the search prefix."""
    keyed_searches = searches.withColumn(
        "_anchor", F.substring(search_text, 1, _PREFIX_LENGTH)
    )
    lengths = [
        length
        for (length,) in keyed_searches.select(F.length("_anchor")).distinct().collect()
    ]
    substrings = transform(
        sequence(lit(1), F.length(subject) + 1),
        lambda start: array(
            *(F.substring(subject, start, length) for length in lengths or [0])
        ),
    )
    keyed_messages = messages.withColumn(
        "_anchor", explode(array_distinct(flatten(substrings)))
    )
    return keyed_messages.join(keyed_searches, "_anchor").drop("_anchor")


def find_hits(
    messages: DataFrame, searches: DataFrame, ignore_case: bool = True
) -> DataFrame:
    """Scan the mailbox once for all feeds and materialize the hits without message content."""
    hits = match_searches(messages, searches, ignore_case)
    return materialize(hits.select(*_SEARCH_COLUMNS, "message_seq", "exact_case"))


def rank_hits(hits: DataFrame) -> DataFrame:
    """Rank each search's hits by recency and flag those selected for its feed.

    Mail server searches are case-insensitive, but only exact-case hits are selected.
    """
    counts = {"recency": lit(1), "exact_so_far": col("exact_case").cast("int")}
    return add_running_sums(
        hits, ["search_id"], [desc("message_seq")], counts
    ).selectExpr(
        "search_id",
        "message_seq",
        "recency",
        "exact_case",
        "exact_case AND (takes_all OR exact_so_far = 1) AS selected",
    )


def _get_latest_hits(hits: DataFrame) -> DataFrame:
    return hits.groupBy(*_SEARCH_COLUMNS).agg(F.max("message_seq").alias("message_seq"))


def group_searches_by_message(hits: DataFrame) -> DataFrame:
    """Return each selected ``message_seq``, with the searches that select it in ``takers``."""
    exact_hits = hits.filter("exact_case")
    selected = union_all(
        [
            _get_latest_hits(exact_hits.filter("NOT takes_all")),
            exact_hits.filter("takes_all"),
        ]
    )
    matching_searches = collect_list(struct(*_SEARCH_COLUMNS)).alias("takers")
    return selected.groupBy("message_seq").agg(matching_searches)


def select_messages(messages: DataFrame, hits: DataFrame) -> DataFrame:
    """Return each selected message once, with the searches that select it in ``takers``."""
    latest_hits = _get_latest_hits(hits.filter("exact_case"))
    search_rows = collect_if_small(latest_hits)
    if search_rows is None:
        return messages.join(group_searches_by_message(hits), "message_seq")

    # Re-parsing headers is much cheaper than shuffling the messages for a join. If all searches are
    # latest-only, the message_seq filter is pushed down to the scan, skipping most other messages.
    if any(search.takes_all for search in search_rows):
        messages = with_headers(messages)
    else:
        is_latest = col("message_seq").isin(
            [search.message_seq for search in search_rows]
        )
        messages = messages.filter(is_latest).withColumn("subject", lit(""))

    def is_selected_by(search: Column) -> Column:
        is_hit = contains("subject", search["subject_to_search"])
        return (search["takes_all"] & is_hit) | (
            search["message_seq"] == col("message_seq")
        )

    matching_searches = F.filter(
        _to_array_literal(latest_hits, search_rows), is_selected_by
    )
    return messages.withColumn("takers", matching_searches).filter("size(takers) > 0")
