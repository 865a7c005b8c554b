"""Cleaned member profiles."""

from pyspark.sql import DataFrame

from stayline.functions.sql import literal
from stayline.operators.calendar import parse_dates
from stayline.operators.cleaning import (
    cast_columns,
    encode_labels,
    fill_missing,
    replace_where,
)
from stayline.schemas import SUMMARY_CATEGORICAL_COLUMNS

# The code of each gender, and the gender of members who gave none.
GENDER_CODES = {"male": 0, "female": 1, "others": 2}
DEFAULT_GENDER = "others"

INVALID_AGE_CONDITION = "bd <= 0 OR bd > 100"


def clean_member_profiles(members: DataFrame) -> DataFrame:
    """Profiles with codes as text, a gender for everyone, and the registration as a date."""
    filled = fill_missing(members, constants={"gender": DEFAULT_GENDER})
    return parse_dates(
        cast_columns(filled, dict.fromkeys(SUMMARY_CATEGORICAL_COLUMNS, "str")),
        ["registration_init_time"],
    )


def build_member_features(
    members: DataFrame, watched: DataFrame | None = None
) -> DataFrame:
    """Readable profiles with the gender encoded and impossible ages repaired.

    An impossible age becomes the mean of all stated ages, the impossible ones included, to two
    decimals. A gender without a code becomes null. ``watched`` is ``members`` under an observation, for the
    one scan that is to carry it.
    """
    profiles = clean_member_profiles(members if watched is None else watched)
    encoded = encode_labels(profiles, "gender", GENDER_CODES, strict=False)
    return replace_where(
        encoded,
        "bd",
        INVALID_AGE_CONDITION,
        members.selectExpr("bround(avg(bd), 2)").scalar(),
    )


def unmapped_genders(members: DataFrame) -> DataFrame:
    """Each spelling of gender that has no code, with its number of profiles."""
    return (
        members.filter(f"NOT array_contains({literal(list(GENDER_CODES))}, gender)")
        .groupBy("gender")
        .count()
    )
