"""SQL literals, identifier formatting and parsing of typed values from strings."""

# Null markers that spreadsheets and DataFrame libraries write to CSV files.
MISSING_VALUE_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Spark's cast also accepts Java literals such as '12d' and '0x1p3', which are typos in this data.
_NUMBER_PATTERN = (
    r"(?i)\A\s*[+-]?(([0-9]+(\.[0-9]*)?|\.[0-9]+)(e[+-]?[0-9]+)?|inf|infinity)\s*\z"
)


def literal(text: str) -> str:
    """Escape and quote ``text`` as a SQL string literal."""
    escaped = text.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"


def format_identifier(prefix: str, number: str, width: int = 4) -> str:
    """Format a prefix and a zero-padded number, such as ``WRK0007``, without truncating."""
    return f"format_string('%s%0{width}d', {literal(prefix)}, {number})"


def parse_text(text: str) -> str:
    """Return the string unchanged, or null if it is a missing-value token."""
    tokens = ", ".join(map(literal, MISSING_VALUE_TOKENS))
    return f"CASE WHEN {text} NOT IN ({tokens}) THEN {text} END"


def parse_number(text: str) -> str:
    """Parse a double in decimal or scientific notation; null for anything else."""
    return f"CASE WHEN {text} RLIKE r'{_NUMBER_PATTERN}' THEN try_cast({text} AS double) END"


def parse_integer(text: str) -> str:
    """Parse an integer, including forms such as ``50.0``; null for anything else."""
    number = parse_number(text)
    return f"CASE WHEN {number} % 1 = 0 THEN try_cast(try_cast({text} AS double) AS int) END"


def parse_boolean(text: str) -> str:
    """Parse ``true`` or ``false`` case-insensitively; null for anything else."""
    return f"CASE lower({text}) WHEN 'true' THEN true WHEN 'false' THEN false END"


def parse_json(text: str) -> str:
    """Parse one JSON document as a variant; null if it is truncated or has trailing content.

    Spark's parser stops after the first value, so the text is parsed as the first element of an
    array whose second element must be a sentinel. The sentinel is the text's own SHA-256 digest,
    which the text cannot contain.
    """
    sentinel = f"sha2({text}, 256)"
    parsed_array = f"""try_parse_json('[' || {text} || ', "' || {sentinel} || '"]')"""
    is_valid = f"try_variant_get({parsed_array}, '$[1]', 'string') = {sentinel}"
    return f"CASE WHEN {is_valid} THEN try_variant_get({parsed_array}, '$[0]') END"
