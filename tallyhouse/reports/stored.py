"""Build individual dashboard reports from previously stored marts, without reading the fact or source tables."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from tallyhouse.models.build import MART_KEYS
from tallyhouse.operators.frames import union_all
from tallyhouse.reports import dashboard
from tallyhouse.storage.catalog import Namespace

# Maps each report name to its builder function and input marts.
REPORTS = {
    "kpi_summary": (
        dashboard.headline_figures,
        ["agg_monthly_orders", "agg_delivery_performance"],
    ),
    "monthly_trend": (dashboard.months_in_order, ["agg_monthly_orders"]),
    "top_categories": (dashboard.leading_categories, ["agg_category_performance"]),
    "state_delivery_ranking": (dashboard.ranked_states, ["agg_delivery_performance"]),
    "payment_share": (dashboard.ranked_payment_types, ["agg_payment_analysis"]),
}


def build_report_from_marts(production: Namespace, name: str) -> DataFrame:
    """Return the same result as the job called ``name``, reading only the stored marts it needs."""
    build_report, mart_names = REPORTS[name]
    return build_report(*map(production.read_files, mart_names))


def unpivot_reports(production: Namespace, names: Iterable[str] = REPORTS) -> DataFrame:
    """Unpivot reports into one long-format table with ``report``, ``label``, ``measure`` and ``value`` columns."""

    def unpivot_report(name: str) -> DataFrame:
        df = build_report_from_marts(production, name)
        labels = [column for column in df.columns if column in MART_KEYS.values()]
        measures = [
            col(column).cast("double") for column in df.columns if column not in labels
        ]
        wide_df = df.select(
            lit(name).alias("report"),
            coalesce(*labels, lit("all")).alias("label"),
            *measures
        )
        return wide_df.unpivot(["report", "label"], None, "measure", "value")

    return union_all(map(unpivot_report, names))
