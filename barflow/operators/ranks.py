"""Exact selection by rank, without a global sort."""

import bisect
import itertools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from barflow.operators.ordered import OrderedRows
from barflow.operators.slices import Extent, KeyValue, SortKey


class Ranking:
    """Rank lookups over rows with a unique `order`, using row counts per `band`.

    `band` is a coarse bucket number that is non-decreasing in that order, such as the day. The counts identify the
    band that contains each rank, so only those bands are shuffled and sorted. One count per band is collected to the
    driver, so the number of bands must not grow with the data.
    """

    def __init__(self, rows: DataFrame, order: Sequence[str], band: Column) -> None:
        self._rows = rows.select(band.alias("_band"), *order)
        self._order = order
        self._sizes = dict(sorted(self._rows.groupBy("_band").count().collect()))
        self.sort_key = SortKey(rows, order)
        self.n_rows = sum(self._sizes.values())

    def keys_at(self, ranks: Sequence[int]) -> list[KeyValue]:
        """Return the sort keys of the rows at a small number of ranks, each between 1 and `n_rows`."""
        if not ranks:
            return []
        all_bands = list(self._sizes)
        band_offsets = [0, *itertools.accumulate(self._sizes.values())]

        def locate_rank(rank: int) -> tuple[int, int]:
            index = bisect.bisect_left(band_offsets, rank) - 1
            return all_bands[index], rank - band_offsets[index]

        locations = [locate_rank(rank) for rank in ranks]
        bands, row_numbers = map(set, zip(*locations))
        sizes = [self._sizes[band] for band in bands]
        candidates = self._rows.where(col("_band").isin(bands))
        ordered = OrderedRows.of(
            candidates, ["_band"], self._order, extent=Extent(sum(sizes), max(sizes))
        )
        numbered = ordered.numbered("_place").rows.select(
            "_band", "_place", self.sort_key.column
        )
        keys = {
            (band, row_number): key
            for band, row_number, key in numbered.where(
                col("_place").isin(row_numbers)
            ).collect()
        }
        return [keys[location].asDict() for location in locations]

    def ranks_passed(self, ranks: Sequence[int]) -> Column:
        """Return a column counting how many of `ranks` are less than or equal to each row's rank."""
        keys = self.keys_at([rank for rank in ranks if rank <= self.n_rows])
        return sum((self.sort_key.at_or_after(key).cast("int") for key in keys), lit(0))
