"""Change-data-capture into slowly changing dimensions (SCD type 1 and type 2).

A change feed has key columns, a sequence column, a delete marker and a
payload. Semantics:

* The highest sequence per key wins, whatever the arrival order, and replaces
  the whole row (nulls included). Every event that is not a delete is an upsert.
* At equal sequence a delete wins, then the caller's tie-break columns (for
  instance the later landing: arrived_at, file_path, line_no).
* A delete of an unknown key emits nothing but still suppresses older events;
  a newer upsert revives the key.
* Type 2 intervals are half-open ``[__START_AT, __END_AT)``; ``__END_AT`` is
  null on the open version; a delete closes a version and opens none; events
  with equal sequence collapse first, so no interval is empty.

Because the winner is a max over a total order, any split, reordering or replay
of the feed gives the same result, which is what makes incremental application
(:mod:`tidemark.streaming.cdc`) safe.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.operators.ordering import latest_by, with_neighbor

DELETED = "__deleted"


@dataclass(frozen=True)
class ChangeFeed:
    """How to read a change feed: key, sequence, delete marker and tie-break columns."""

    keys: tuple[str, ...]
    sequence: str
    delete_when: Column
    tiebreak: tuple[str, ...] = ()
    control: tuple[str, ...] = field(default=())

    def mark(self, events: DataFrame) -> DataFrame:
        """Add the boolean delete flag (a null marker is not a delete)."""
        return events.withColumn(DELETED, F.coalesce(self.delete_when, F.lit(False)))

    def order(self) -> list[str]:
        return [self.sequence, DELETED, *self.tiebreak]


def check_keys(events: DataFrame, feed: ChangeFeed) -> None:
    """Raise when a key or sequence is null: such events cannot be placed."""
    cond = F.lit(False)
    for c in (*feed.keys, feed.sequence):
        cond = cond | F.col(c).isNull()
    bad = events.where(cond).limit(1).count()
    if bad:
        raise ValueError(f"change feed has null keys or sequence in {feed.keys + (feed.sequence,)}")


def compact(events: DataFrame, feed: ChangeFeed) -> DataFrame:
    """The resolving event per key, tombstones kept (``__deleted`` true)."""
    return latest_by(feed.mark(events), list(feed.keys), feed.order())


def latest_by_key(marked: DataFrame, feed: ChangeFeed) -> DataFrame:
    """Compaction of events that already carry the delete flag."""
    return latest_by(marked, list(feed.keys), feed.order())


def scd1(events: DataFrame, feed: ChangeFeed, drop: Sequence[str] = ()) -> DataFrame:
    """Current state: one row per key whose winning event is an upsert."""
    winners = compact(events, feed)
    return winners.where(~F.col(DELETED)).drop(DELETED, *feed.control, *drop)


def collapse_ties(marked: DataFrame, feed: ChangeFeed) -> DataFrame:
    """One event per (key, sequence): the tie winner."""
    return latest_by(marked, [*feed.keys, feed.sequence], [DELETED, *feed.tiebreak])


def with_ends(collapsed: DataFrame, feed: ChangeFeed, bucket: Column | None = None, end: str = "__END_AT") -> DataFrame:
    """Add the instant of each event's successor (null for a key's last one); events are unique per key and sequence."""
    linked = with_neighbor(collapsed, list(feed.keys), [feed.sequence], [feed.sequence], "next", "__next_", bucket)
    return linked.withColumnRenamed(f"__next_{feed.sequence}", end)


def scd2(
    events: DataFrame,
    feed: ChangeFeed,
    drop: Sequence[str] = (),
    bucket: Column | None = None,
    start: str = "__START_AT",
    end: str = "__END_AT",
) -> DataFrame:
    """History: one row per remaining upsert with ``start``/``end`` instants.

    ``bucket`` (e.g. the day of the sequence) splits a hot key's events across
    tasks when finding each event's successor; see
    :func:`tidemark.operators.ordering.with_neighbor`.
    """
    linked = with_ends(collapse_ties(feed.mark(events), feed), feed, bucket, end)
    return linked.where(~F.col(DELETED)).withColumn(start, F.col(feed.sequence)).drop(DELETED, *feed.control, *drop)


def as_of(events: DataFrame, feed: ChangeFeed, instant: Column, drop: Sequence[str] = ()) -> DataFrame:
    """State at ``instant``: type 1 over the events sequenced at or before it."""
    return scd1(events.where(F.col(feed.sequence) <= instant), feed, drop)
