"""Validation rules for appending a new batch to the historical data."""

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame

from stayline.functions.sql import case_when, literal
from stayline.operators.calendar import DateWindow, date_column_expr, parse_dates
from stayline.operators.frames import aggregate, union_all
from stayline.operators.joins import salted_join
from stayline.schemas import MEMBER_KEY, RAW_DATE_COLUMNS

# Default ingestion window and exclusive upper bound on plausible expiry dates.
DEFAULT_WINDOW = DateWindow(dt.date(2017, 3, 1), dt.date(2017, 3, 31))
DEFAULT_EXPIRY_LIMIT = dt.date(2017, 12, 31)


def get_date_columns(df: DataFrame) -> list[str]:
    """Return a raw table's date columns. The first is the event date."""
    return [name for name in RAW_DATE_COLUMNS if name in df.columns]


def parse_raw_dates(df: DataFrame) -> DataFrame:
    """Parse all date columns of a raw table."""
    return parse_dates(df, get_date_columns(df))


@dataclass(frozen=True)
class IngestionRules:
    """Validation rules for incoming listening logs and transactions.

    A row is accepted if its event date is strictly inside the window and its member has both a profile and a
    label. Transactions must also have an expiry date before ``expiry_limit``.
    """

    members: DataFrame
    labels: DataFrame
    window: DateWindow = DEFAULT_WINDOW
    expiry_limit: dt.date = DEFAULT_EXPIRY_LIMIT

    def accepted(self, df: DataFrame) -> DataFrame:
        """Return the accepted rows with their dates parsed."""
        return parse_raw_dates(self.admitted(df))

    def admitted(self, df: DataFrame) -> DataFrame:
        """Return the accepted rows with their raw values unchanged."""
        date_filtered_df = df.filter(" AND ".join(self._date_rules(df).values()))
        valid_keys_df = self.members.select(MEMBER_KEY).join(
            self.labels, MEMBER_KEY, "left_semi"
        )
        return salted_join(date_filtered_df, valid_keys_df, MEMBER_KEY, "left_semi")

    def outcomes(self, df: DataFrame) -> DataFrame:
        """Count rows and members by validation outcome: the first failed rule, or 'accepted'."""
        failure_conditions = {
            outcome: f"({rule}) IS NOT TRUE"
            for outcome, rule in self._date_rules(df).items()
        }
        flagged_df = df.selectExpr(
            MEMBER_KEY, f"{case_when(failure_conditions)} AS date_fault"
        )
        per_member_df = (
            aggregate(flagged_df, [MEMBER_KEY, "date_fault"], {"row_count": "count(*)"})
            .join(
                self.members.selectExpr(MEMBER_KEY, "TRUE AS profiled"),
                MEMBER_KEY,
                "left",
            )
            .join(
                self.labels.selectExpr(MEMBER_KEY, "TRUE AS labelled"),
                MEMBER_KEY,
                "left",
            )
        )
        member_outcome = case_when(
            {"no_profile": "profiled IS NULL", "no_label": "labelled IS NULL"},
            "accepted",
        )
        return aggregate(
            per_member_df.selectExpr(
                "*", f"coalesce(date_fault, {member_outcome}) AS outcome"
            ),
            ["outcome"],
            {"row_count": "sum(row_count)", "member_count": f"count({MEMBER_KEY})"},
        )

    def appended(self, history: DataFrame, df: DataFrame) -> DataFrame:
        """Union the full history and the accepted rows by column name, with dates parsed."""
        return union_all([parse_raw_dates(history), self.accepted(df)])

    def _date_rules(self, df: DataFrame) -> dict[str, str]:
        event_date_col = get_date_columns(df)[0]
        rules = {
            "bad_date": f"{date_column_expr(df, event_date_col)} IS NOT NULL",
            "outside_window": self.window.holds(df, event_date_col, inclusive=False),
        }
        if "membership_expire_date" in df.columns:
            rules["expiry"] = (
                f"{date_column_expr(df, 'membership_expire_date')} < {literal(self.expiry_limit)}"
            )
        return rules
