"""Extract and parse the JSON object in a free-text LLM response."""

from pyspark.sql import Column
from pyspark.sql.functions import expr


def extract_object_text(text: str) -> Column:
    """Extract the text from the first `{` to the last `}`, dropping code fences and prose; empty if there is no match."""
    return expr(rf"coalesce(regexp_extract({text}, r'(?s)\A[^{{]*+(\{{.*\}})'), '')")


def parse_wrapped_json(json_text: str) -> Column:
    """Wrap `json_text` in a two-element JSON array and parse it as a variant. Unwrap it with `unwrap_strict_json`.

    Spark's parser stops after one value and would accept `{...} {...}` as an object. The second element is a hash of
    the text, a sentinel that the parser reaches only if the text was exactly one value.
    """
    return expr(
        f"try_parse_json(concat('[', {json_text}, ',', STRING(xxhash64({json_text})), ']'))"
    )


def unwrap_strict_json(json_text: str, wrapped: str) -> Column:
    """Extract the variant from `parse_wrapped_json(json_text)`; null unless the text is exactly one strict JSON value."""
    hash_matches = (
        f"try_variant_get({wrapped}, '$[1]', 'bigint') = xxhash64({json_text})"
    )
    return expr(f"IF({hash_matches}, try_variant_get({wrapped}, '$[0]'), NULL)")


def list_field(document: str, name: str) -> Column:
    """Read an array field as strings, keeping nulls and casting numbers; empty if it is missing or not an array."""
    return _field(document, name, "array<string>", default="array()")


def text_field(document: str, name: str, default: str) -> Column:
    """Read a string field, falling back to `default` if it is missing or null."""
    return _field(document, name, "string", default=f"'{default}'")


def _field(document: str, name: str, data_type: str, default: str) -> Column:
    """Read a field as `data_type`, falling back to `default`. A null document yields null, not the default."""
    value = (
        f"coalesce(try_variant_get({document}, '$.{name}', '{data_type}'), {default})"
    )
    return expr(f"IF({document} IS NULL, NULL, {value})")
