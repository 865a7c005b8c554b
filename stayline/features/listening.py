"""Per-member features derived from listening logs."""

from pyspark.sql import DataFrame

from stayline.operators.calendar import parse_dates
from stayline.operators.cleaning import log_scale
from stayline.operators.grouping import AggregationSpec
from stayline.schemas import LISTENING_MEASURES, MEMBER_KEY


def listening_rows(logs: DataFrame) -> DataFrame:
    """Parse the date column and log-transform the heavily skewed listening measures."""
    return log_scale(parse_dates(logs, ["date"]), LISTENING_MEASURES)


LISTENING_FEATURES = AggregationSpec(
    MEMBER_KEY,
    {
        **{measure: ("mean", measure) for measure in LISTENING_MEASURES},
        "login_freq": ("count", "date"),
        "last_login": ("max", "date"),
    },
    prepare=listening_rows,
)
