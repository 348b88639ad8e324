"""Keeping a stored top-k per group up to date."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from clickloom.sources.stores import Transform, VersionedTable
from clickloom.workspace import cached


def refresh_leaderboard(
    board: VersionedTable,
    version: int,
    changed: DataFrame,
    group: Sequence[str],
    entrant: str,
    choose: Transform,
) -> None:
    """Rewrite the groups of ``board`` in which some running totals have ``changed``.

    Totals only grow, so a group's new leaders are among its old ones and the changed entrants.
    ``choose`` picks and ranks them.
    """
    changed = cached(changed)
    standing = board.lookup(changed.select(*group), before=version).select(
        *changed.columns
    )
    unchanged = standing.join(changed, [*group, entrant], "left_anti")
    board.write(version, choose(changed.unionByName(unchanged)))
