"""Persisted price totals, maintained incrementally as individual sales are updated or deleted."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from deedlens.concurrency import run_in_parallel
from deedlens.functions.sql import with_sql_columns, summarize
from deedlens.operators.changes import compute_net_deltas, build_totals_change_set
from deedlens.plans.preparation import priced
from deedlens.scratch import materialize
from deedlens.sources import files
from deedlens.sources.tables import from_rows
from deedlens.sources.versioned import VersionedTable

# Totals are decimals so that retracting a price is exact. Prices with more than 15 digits are
# summed separately, in units of 10^price_scale, so that no finite price can overflow a total.
_PRICE_SCALE_EXPR = "int(greatest(floor(log10(abs(price))) - 14, 0))"
DECIMAL_PRICE_EXPR = "CAST(price / pow(10, price_scale) AS DECIMAL(38, 10))"


class PriceTotals:
    """Two tables versioned together: each sale's last applied state (``counted``) and ``totals``.

    ``measures`` maps each total per ``group_keys`` to the SQL for one sale's contribution. It must
    include ``sale_count`` and ``price_total``. Sales with a null price are stored but not summed.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        sale_schema: StructType | str,
        group_keys: Sequence[str],
        measures: Mapping[str, str],
    ) -> None:
        self._groups = list(group_keys)
        self._keys = [*group_keys, "price_scale"]
        self._amounts = measures
        schema = self._sum(from_rows(spark, [], sale_schema)).schema
        self.counted = VersionedTable(
            spark, files.join(root, "counted"), sale_schema, ["sale_id"]
        )
        self.totals = VersionedTable(
            spark, files.join(root, "totals"), schema, self._keys
        )

    @property
    def version(self) -> int:
        """The latest version committed to both tables."""
        return min(self.counted.version, self.totals.version)

    def start_from(self, sales: DataFrame) -> None:
        """Initialize both tables at version 0. Duplicate sale ids are allowed."""
        self.counted.replace(sales, 0)
        self.totals.replace(materialize(self._sum(self.counted.read())), 0)

    def recount(self, changes: DataFrame, version: int) -> None:
        """Retract the changed sales' stored rows from the totals and add their new rows.

        ``changes`` is a materialized change set. Only files containing the affected sales and
        groups are read. Both tables are read as they were before this version, so a retry is
        idempotent regardless of which table an interrupted attempt had already written.
        """

        def update_totals() -> None:
            removed = _with_price_scale(self.counted.read(version, changes))
            added = _with_price_scale(changes)
            deltas = materialize(
                compute_net_deltas(removed, added, self._keys, self._amounts)
            )
            stored = self.totals.read(version, deltas)
            self.totals.merge(
                build_totals_change_set(stored, deltas, self._keys), version
            )

        run_in_parallel(
            self.totals.spark,
            update_totals,
            lambda: self.counted.merge(changes, version),
        )

    def means(self, totals: DataFrame | None = None) -> DataFrame:
        """Compute counts and ``avg_price`` per group from ``totals``, or from the current table."""
        count_exprs = {
            name: f"sum({name})" for name in self._amounts if name != "price_total"
        }
        # Scale by a power of two to avoid overflow without losing precision.
        total_expr = "sum(double(price_total) * pow(2, -64) * pow(10, price_scale))"
        mean_expr = f"try_divide({total_expr}, sum(sale_count)) * pow(2, 64)"
        df = self.totals.read() if totals is None else totals
        return summarize(df, self._groups, **count_exprs, avg_price=mean_expr)

    def _sum(self, sales: DataFrame) -> DataFrame:
        sum_exprs = {name: f"sum({expr})" for name, expr in self._amounts.items()}
        return summarize(_with_price_scale(sales), self._keys, **sum_exprs)


def _with_price_scale(sales: DataFrame) -> DataFrame:
    return with_sql_columns(priced(sales), price_scale=_PRICE_SCALE_EXPR)
