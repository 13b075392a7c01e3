"""SQL fragments (DuckDB dialect) shared by the reports' SQL checks.

The reports' own SQL texts sit beside their Spark code; these fragments spell
out the parsing rules once so every check parses cells the same way.
"""

# Reviewer_Score trimmed of spaces, read as a finite plain decimal, else NULL.
SCORE = (
    "CASE WHEN regexp_full_match(trim(Reviewer_Score, ' '), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') "
    "THEN TRY_CAST(trim(Reviewer_Score, ' ') AS DECIMAL(30,12)) END"
)


def decimal_of(column: str) -> str:
    """A text column trimmed of spaces and read as a finite plain decimal."""
    return (
        f"CASE WHEN regexp_full_match(trim({column}, ' '), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') "
        f"THEN TRY_CAST(trim({column}, ' ') AS DECIMAL(30,12)) END"
    )


def number_of(column: str) -> str:
    """As decimal_of, as the nearest double."""
    return (
        f"CASE WHEN regexp_full_match(trim({column}, ' '), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') "
        f"THEN TRY_CAST(trim({column}, ' ') AS DOUBLE) END"
    )


# Review_Date read strictly as month/day/four-digit year, else NULL.
DATE = (
    "CASE WHEN regexp_full_match(Review_Date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') "
    "THEN CAST(try_strptime(Review_Date, '%m/%d/%Y') AS DATE) END"
)


def mean(x: str) -> str:
    """Exact mean of a decimal expression as a double."""
    return f"CASE WHEN count({x}) > 0 THEN CAST(sum({x}) AS DOUBLE) / count({x}) END"


def words(text: str) -> str:
    """The words of a text, stop words included."""
    return f"regexp_extract_all(lower({text}), '[a-z0-9_]+')"


STOP = "(SELECT word FROM stop_words WHERE word IS NOT NULL)"
