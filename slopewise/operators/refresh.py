"""Incrementally refresh stored profile-based recommendations without reprocessing old sessions."""

from typing import NamedTuple

from pyspark.sql import DataFrame

from slopewise.operators.history import (
    History,
    merge_totals,
    sum_features,
    count_segments,
    with_profile,
)
from slopewise.operators.recommenders import DEFAULT_COUNT, nearest_slopes
from slopewise.session import checkpoint, run_concurrently
from slopewise.sources.outputs import KeyedTable, OutputStore, Table

# A session without an upload time counts as older than all others.
_MISSING_TIMESTAMP = -(2**63)
_UPLOADED_AT_MICROS = f"coalesce(timestampdiff(MICROSECOND, timestamp_ntz'1970', uploaded_at), {_MISSING_TIMESTAMP})"


class _Watermark(NamedTuple):
    """The input covered by a write: the number of ``sessions`` uploaded up to ``until``."""

    number: int
    catalogue: int
    sessions: int
    until: int

    @property
    def tag(self) -> str:
        return "_".join(map(str, self))


def _read_watermarks(table: Table | KeyedTable) -> list[_Watermark]:
    return [_Watermark(*map(int, tag.split("_"))) for tag in table.tags()]


class RecommendationStore:
    """Stores running profile totals, the slopes skied so far, and the derived recommendations.

    The store tracks a growing session log and tags every write with a watermark. The watermark
    identifies new sessions and makes merges idempotent, so retrying an interrupted merge does not
    double-count.
    """

    def __init__(
        self, outputs: OutputStore, slopes: DataFrame, count: int = DEFAULT_COUNT
    ):
        self.profiles = outputs.keyed_table("profile_totals", "persona_guid")
        self.skied = outputs.table("skied_slopes")
        self.recommendations = outputs.keyed_table(
            "current_recommendations", "persona_guid"
        )
        self._slopes = slopes
        self._count = count
        digest = f"coalesce(bit_xor(xxhash64(pid, features, {count:d})), 0)"
        self._catalogue = slopes.selectExpr(digest).first()[0]

    def refresh(self, baseline: DataFrame, sessions: DataFrame) -> DataFrame:
        """Refresh recommendations from ``sessions`` and diff them against those for ``baseline``.

        ``baseline`` is an earlier part of the same session log. Returns
        ``persona_guid, pid, old_rank, new_rank, change``.
        """
        watermarks = self._catch_up(baseline, past_will_do=True), self._catch_up(
            sessions
        )
        old, new = (
            self.recommendations.read(watermark.tag).selectExpr(
                "persona_guid", "pid", f"rank {alias}"
            )
            for watermark, alias in zip(
                watermarks, ("old_rank", "new_rank"), strict=True
            )
        )
        change = """CASE
            WHEN old_rank IS NULL THEN 'added'
            WHEN new_rank IS NULL THEN 'dropped'
            WHEN old_rank <> new_rank THEN 'moved'
            ELSE 'kept'
        END"""
        return old.join(new, ["persona_guid", "pid"], "full").selectExpr(
            "*", f"{change} AS change"
        )

    def _catch_up(self, sessions: DataFrame, past_will_do: bool = False) -> _Watermark:
        """Merge sessions uploaded since the last watermark, reading only timestamps for the rest.

        The store is fully rebuilt if the catalogue has changed, or if sessions were added to or
        removed from the merged part of the log. Merged sessions must not be edited, as edits are
        not detected.
        """
        watermarks = _read_watermarks(self.recommendations)
        latest = (
            watermarks[-1] if watermarks else _Watermark(0, 0, -1, _MISSING_TIMESTAMP)
        )
        is_merged = f"{_UPLOADED_AT_MICROS} <= {latest.until}"
        num_sessions, max_uploaded_at, num_merged = sessions.selectExpr(
            "count(*)",
            f"coalesce(max({_UPLOADED_AT_MICROS}), {_MISSING_TIMESTAMP})",
            f"count_if({is_merged})",
        ).first()
        target = (self._catalogue, num_sessions, max_uploaded_at)
        for stored in watermarks if past_will_do else watermarks[-1:]:
            if stored[1:] == target:
                return stored

        # An interrupted merge of different input leaves its sessions in the running totals.
        started = [
            watermark
            for table in (self.profiles, self.skied)
            for watermark in _read_watermarks(table)[-1:]
        ]
        watermark = _Watermark(latest.number + 1, *target)
        unchanged = (latest.catalogue, latest.sessions) == (self._catalogue, num_merged)
        if unchanged and set(started) <= {latest, watermark}:
            self._merge(
                self._history(sessions.filter(f"NOT {is_merged}")), watermark.tag
            )
        else:
            watermark = _Watermark(max([latest, *started]).number + 1, *target)
            self._start_over(self._history(sessions), watermark.tag)
        return watermark

    def _history(self, sessions: DataFrame) -> History:
        return History(self._slopes, checkpoint(count_segments(sessions)))

    def _start_over(self, history: History, tag: str) -> None:
        totals, _ = run_concurrently(
            self.profiles.spark,
            lambda: self.profiles.replace(
                sum_features(history.visits(), ["persona_guid"]), tag
            ),
            lambda: self.skied.replace(history.skied_ids(), tag),
        )
        self.recommendations.replace(self._lists(totals), tag)

    def _merge(self, history: History, tag: str) -> None:
        """Merge new history and upsert recommendations for the affected personas.

        A persona is affected only if it has new visits or one of its recommended slopes was skied.
        """
        new_totals = sum_features(history.visits(), ["persona_guid"])
        existing_totals = self.profiles.lookup(new_totals)
        totals = merge_totals(existing_totals.unionByName(new_totals), ["persona_guid"])
        newly_skied = history.skied_ids().join(self.skied.read(), "pid", "left_anti")
        run_concurrently(
            self.profiles.spark,
            lambda: self.profiles.upsert(totals, tag),
            lambda: self.skied.append(newly_skied, tag),
        )
        invalidated = self.recommendations.read().join(
            self.skied.read(), "pid", "left_semi"
        )
        affected = history.counts.select("persona_guid").union(
            invalidated.select("persona_guid")
        )
        affected_totals = checkpoint(self.profiles.lookup(affected))
        self.recommendations.upsert(
            self._lists(affected_totals), tag, clearing=affected_totals
        )

    def _lists(self, totals: DataFrame) -> DataFrame:
        candidates = self._slopes.join(self.skied.read(), "pid", "left_anti")
        return nearest_slopes(with_profile(totals), candidates, self._count)
