"""Calendar SQL expressions that don't depend on the session's time zone."""

_MICROS_PER_DAY = 86_400_000_000


def month_number(date: str) -> str:
    """Return the months since year 0, so that consecutive months differ by 1."""
    return f"(year({date}) * 12 + month({date}) - 1)"


def quarter_number(date: str) -> str:
    """Return the quarters since year 0, so that consecutive quarters differ by 1."""
    return f"(year({date}) * 4 + quarter({date}) - 1)"


def utc_week_start(timestamp: str) -> str:
    """Return the Monday that starts the timestamp's UTC week."""
    micros = f"unix_micros({timestamp})"
    days = f"({micros} - pmod({micros}, {_MICROS_PER_DAY})) DIV {_MICROS_PER_DAY}"
    return f"trunc(date_from_unix_date(CAST({days} AS INT)), 'week')"


def hours_between(start: str, end: str) -> str:
    """Return the fractional hours elapsed between two timestamps."""
    return f"((unix_micros({end}) - unix_micros({start})) / 3600000000D)"
