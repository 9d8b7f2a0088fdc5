"""Date parsing, date keys and calendar attributes."""

# Spark's cast also accepts '2025', '2025-01' and trailing text, which must be rejected here.
_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"


def parse_date(text: str) -> str:
    """Parse a ``yyyy-M-d`` string as a date; null for any other format or an invalid date."""
    return (
        f"CASE WHEN {text} RLIKE r'{_DATE_PATTERN}' THEN try_cast({text} AS date) END"
    )


def date_key(date: str) -> str:
    """Compute a date's integer ``yyyyMMdd`` key, so facts need no date dimension lookup."""
    return f"(year({date}) * 10000 + month({date}) * 100 + day({date}))"


def date_from_key(key: str) -> str:
    """Convert a ``yyyyMMdd`` key to a date."""
    return f"make_date({key} div 10000, {key} div 100 % 100, {key} % 100)"


def month_start(date: str) -> str:
    """Truncate a date to the first day of its month, aliased as ``month_start``."""
    return f"trunc({date}, 'month') AS month_start"


def utc_date(timestamp: str) -> str:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return f"date_from_unix_date(CAST(floor(unix_seconds({timestamp}) / 86400) AS int))"


def calendar_attributes(date: str) -> dict[str, str]:
    """Return a date's reporting attributes, using the ISO week but the calendar year."""
    return {
        "day": f"day({date})",
        "month": f"month({date})",
        "month_name": f"date_format({date}, 'MMMM')",
        "quarter": f"quarter({date})",
        "year": f"year({date})",
        "week_of_year": f"weekofyear({date})",
        "day_of_week": f"date_format({date}, 'EEEE')",
        "is_weekend": f"weekday({date}) >= 5",
    }
