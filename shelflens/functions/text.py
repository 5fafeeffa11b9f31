"""String expressions for manually entered names, product titles and JSON."""

from __future__ import annotations

# Report serialization keeps null fields and writes timestamps with microseconds and a UTC offset.
REPORT_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx",
}
WORD_CHARACTER = r"[\p{L}\p{M}\p{N}]"  # Any Unicode letter, mark or number
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def normalize_name(text: str) -> str:
    """Lowercase and trim a brand, seller or label for comparison.

    Only U+0020 is trimmed; tabs and non-breaking spaces are preserved.
    """
    return f"trim(lower({text}))"


def words(text: str) -> str:
    """Split Unicode text into uppercase words. Unlike lowercasing, this makes the German sharp s match SS."""
    return f"regexp_extract_all(upper({text}), r'{WORD_CHARACTER}+', 0)"


def object_keys(text: str) -> str:
    """Return the top-level keys of a JSON object, or null unless the entire text is one well-formed object.

    ``json_object_keys`` accepts single quotes and ignores anything after the closing brace, so the
    text is first validated by parsing it strictly as an array element. Only a complete value yields
    one element on its own and two when another element is appended.
    """

    def parsed_array_size(suffix: str) -> str:
        json_array = f"concat('[', {text}, '{suffix}')"
        return f"size(from_json({json_array}, 'array<map<string, string>>', {_options_to_sql_map(_STRICT_JSON_OPTIONS)}))"

    return f"CASE WHEN {parsed_array_size(']')} = 1 AND {parsed_array_size(',{}]')} = 2 THEN json_object_keys({text}) END"


def to_report_json(value: str) -> str:
    """Serialize a struct or array to compact JSON using ``REPORT_JSON_OPTIONS``."""
    return f"to_json({value}, {_options_to_sql_map(REPORT_JSON_OPTIONS)})"


def _options_to_sql_map(options: dict[str, str]) -> str:
    escaped = (text.replace("'", r"\'") for pair in options.items() for text in pair)
    return "map('" + "', '".join(escaped) + "')"
