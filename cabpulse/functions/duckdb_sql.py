"""DuckDB SQL equivalents of this package's column expressions, for cross-checking Spark's results."""


def floor_time(timestamp: str, bucket_seconds: int = 60) -> str:
    """Return SQL that rounds a timestamp down to the start of its UTC bucket."""
    width_us = bucket_seconds * 1_000_000
    return f"make_timestamptz(epoch_us({timestamp}) - (epoch_us({timestamp}) % {width_us} + {width_us}) % {width_us})"


def utc_date(timestamp: str) -> str:
    """Return SQL for the UTC date of a timestamp."""
    return f"make_timestamp(epoch_us({timestamp}))::DATE"


def format_iso_seconds(timestamp: str) -> str:
    """Return SQL that formats a timestamp as YYYY-MM-DDThh:mm:ss."""
    return f"strftime(make_timestamp(epoch_us({timestamp})), '%Y-%m-%dT%H:%M:%S')"


def parse_timestamp_text(text: str) -> str:
    """Return SQL that parses a timestamp string in the feed's format, yielding null if it is invalid."""
    pattern = r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:[0-5]\d\.\d{1,6}Z"
    return f"CASE WHEN regexp_full_match({text}, '{pattern}') THEN try_cast({text} AS TIMESTAMPTZ) END"


def format_duration(micros: str) -> str:
    """Return SQL that formats signed microseconds as an ISO 8601 duration string."""
    remainder_us = f"((({micros}) % 86400000000 + 86400000000) % 86400000000)::BIGINT"
    seconds = f"regexp_replace(printf('%d.%06d', {remainder_us} // 1000000 % 60, {remainder_us} % 1000000), '[.]?0*$', '')"
    return (
        f"printf('P%dDT%dH%dM%sS', ((({micros}) - {remainder_us}) // 86400000000)::BIGINT, "
        f"{remainder_us} // 3600000000, {remainder_us} // 60000000 % 60, {seconds})"
    )


def parse_duration(text: str) -> str:
    """Return SQL that parses a duration string into signed microseconds, yielding null if it is invalid."""
    pattern = r"^P(-?\d+)DT(\d+)H(\d+)M(\d+(\.\d{1,6})?)S$"
    days, hours, minutes, seconds = (
        f"try_cast(regexp_extract({text}, '{pattern}', {group}) AS DECIMAL(24, 6))"
        for group in range(1, 5)
    )
    return f"(({days} * 86400 + {hours} * 3600 + {minutes} * 60 + {seconds}) * 1000000)::BIGINT"


def distance_km(lat_a: str, lon_a: str, lat_b: str, lon_b: str) -> str:
    """Return SQL for the haversine distance between two points, in kilometres."""
    return (
        f"2 * 6371 * asin(sqrt(pow(sin(radians({lat_b} - {lat_a}) / 2), 2)"
        f" + cos(radians({lat_a})) * cos(radians({lat_b})) * pow(sin(radians({lon_b} - {lon_a}) / 2), 2)))"
    )


HAS_VALID_LOCATION = "(lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180 AND NOT (lat = 0 AND lon = 0))"
