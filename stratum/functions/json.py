"""JSON documents as Spark variants.

Documents are parsed once into ``VariantType`` and read with paths such as
``$.a.b`` or ``$.a[0].b``. Every reader here is a built-in expression, so it runs
inside whole-stage code generation and never sends rows to Python.
"""

from __future__ import annotations

from typing import Union

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

ColumnOrName = Union[Column, str]

# Reader options: numbers may have leading zeros, such as 0123; all else is as JSON defines it.
LENIENT_JSON = {"allowNumericLeadingZeros": "true", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Whether the parser accepts objects that repeat a key.
REPEATED_KEYS = "spark.sql.variant.allowDuplicateKeys"

# A whole number: optional sign, then digits.
WHOLE_NUMBER_TEXT = r"^[+-]?[0-9]+$"


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse(text: ColumnOrName, lenient: bool = True) -> Column:
    """Parse a text that is one JSON value into a variant; any other text gives NULL.

    The lenient form also accepts numbers with leading zeros (``0123`` is 123). Where a key
    repeats within an object, its last value counts.

    A parser stops at the end of the first value. So the text is parsed as the first of two
    members of an object, where nothing but a comma may follow it.
    """
    SparkSession.active().conf.set(REPEATED_KEYS, "true")
    options = LENIENT_JSON if lenient else LENIENT_JSON | {"allowNumericLeadingZeros": "false"}
    members = F.from_json(F.concat(F.lit('{"value":'), _col(text), F.lit(',"<end>":0}')), "map<string,variant>", options)
    # The array makes every reader parse the text once, however often it asks for the members.
    whole = F.filter(F.array(members), lambda found: F.size(found) == 2)
    return F.try_element_at(whole, F.lit(1))["value"]


def is_one_value(text: ColumnOrName, lenient: bool = True) -> Column:
    """Whether a text is a single JSON value, with nothing after it."""
    return parse(text, lenient).isNotNull()


def _is_boolean(v: ColumnOrName, path: str) -> Column:
    return F.schema_of_variant(F.try_variant_get(_col(v), path, "variant")) == "BOOLEAN"


def get(v: ColumnOrName, path: str = "$", type_: str = "variant") -> Column:
    """The value at ``path`` cast to ``type_``; NULL when absent or not castable."""
    return F.try_variant_get(_col(v), path, type_)


def text(v: ColumnOrName, path: str = "$") -> Column:
    """The value at ``path`` as text: strings as stored, other values as JSON."""
    return F.try_variant_get(_col(v), path, "string")


def whole(v: ColumnOrName, path: str = "$") -> Column:
    """The value at ``path`` as a whole number.

    JSON numbers and numeric text are accepted; fractions round half up, going
    through ``decimal(38,0)`` so large values never lose digits.
    """
    number = F.try_variant_get(_col(v), path, "decimal(38,0)").try_cast("bigint")
    return F.when(~_is_boolean(v, path), number)


def whole_strict(v: ColumnOrName, path: str = "$") -> Column:
    """A whole number written as a JSON integer or digit text (spaces ignored).

    Fractions and other text give NULL, so an identifier is never rounded into
    another one.
    """
    t = F.trim(F.try_variant_get(_col(v), path, "string"))
    return F.when(t.rlike(WHOLE_NUMBER_TEXT), t.try_cast("bigint"))


def boolean(v: ColumnOrName, path: str = "$") -> Column:
    """The value at ``path`` as a Boolean; NULL when absent or not Boolean."""
    return F.when(_is_boolean(v, path), F.try_variant_get(_col(v), path, "boolean"))


def json_text(v: ColumnOrName) -> Column:
    """Compact JSON text of a variant; object keys come out sorted."""
    return F.to_json(_col(v))


def array_of(v: ColumnOrName, path: str = "$") -> Column:
    """The array at ``path`` as ``array<variant>``; NULL when it is not an array."""
    return F.try_variant_get(_col(v), path, "array<variant>")


def object_of(v: ColumnOrName, path: str = "$") -> Column:
    """The object at ``path`` as ``map<string,variant>``; NULL when not an object."""
    return F.try_variant_get(_col(v), path, "map<string,variant>")


def size_of(v: ColumnOrName, path: str = "$") -> Column:
    """Number of elements of the array at ``path``; NULL when it is not an array."""
    return F.array_size(array_of(v, path))


def is_absent(v: ColumnOrName, path: str) -> Column:
    """True when ``path`` does not exist; a JSON ``null`` there is not absent."""
    return F.try_variant_get(_col(v), path, "variant").isNull()


def is_json_null(v: ColumnOrName, path: str = "$") -> Column:
    """True when the value at ``path`` is a JSON ``null``."""
    return F.coalesce(F.is_variant_null(F.try_variant_get(_col(v), path, "variant")), F.lit(False))


def pluck(v: ColumnOrName, array_path: str, field_path: str, type_: str = "variant") -> Column:
    """One field of every element of an array, in element order.

    A missing field gives a NULL element; a missing or non-array value gives NULL.
    """
    return F.transform(array_of(v, array_path), lambda e: F.try_variant_get(e, field_path, type_))


def to_array(v: ColumnOrName) -> Column:
    """Wrap a value in an array; arrays pass through and NULL stays NULL."""
    c = _col(v)
    return F.when(c.isNotNull(), F.coalesce(array_of(c), F.array(c)))


def contains(array: ColumnOrName, value: ColumnOrName) -> Column:
    """Whether ``array`` holds ``value``; a NULL element never causes a NULL answer."""
    x = _col(value)
    return F.exists(_col(array), lambda e: e.eqNullSafe(x))


def object_json(*fields: Column) -> Column:
    """Compact JSON object of the named fields; NULL fields are left out.

    Variant fields are written as nested JSON, not as quoted text. Timestamps keep
    microseconds.
    """
    return F.to_json(
        F.struct(*fields),
        {
            "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
            "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
        },
    )


# A quoted text, and a number with a fraction, an exponent or leading zeros, that is no part of a
# longer word and no key. Other numbers have one notation.
_TEXT = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
_NUMBER = r"(?<![\w.+-])-?(?=0[0-9]|[0-9]++[.eE])[0-9]++(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?(?![\w.+-])(?!\s*+:)"


def numbers_as_texts(text: ColumnOrName) -> Column:
    """JSON text with its numbers in quotes, so that they are read exactly as written.

    A parsed document keeps the value of a number, but not its notation: ``3.20`` and ``1e2`` would come
    out as ``3.2`` and ``100.0``. Whole numbers are still read by ``whole``.
    """
    # A text is put back as it is. A number is put between copies of the next quote, of which one
    # is added at the end.
    pattern = f'({_TEXT})|({_NUMBER})(?=[^"]*+("))'
    quoted = F.regexp_replace(F.concat(_col(text), F.lit('"')), pattern, "$1$3$2$3")
    has_some = _col(text).rlike("[0-9][.eE]|(?<![0-9.])0[0-9]")
    return F.when(has_some, F.substr(quoted, F.lit(1), F.length(quoted) - 1)).otherwise(_col(text))


def _written_out(number: Column) -> Column:
    """A number without its exponent, if 20 digits before and 18 after the point can hold it."""
    exact = number.try_cast("decimal(38,18)")
    whole = number.cast("double").try_cast("decimal(38,0)")
    return F.when(exact.cast("double") == number.cast("double"), F.regexp_replace(exact.cast("string"), r"\.?0+$", "")).otherwise(
        F.coalesce(F.when(F.abs(number.cast("double")) > 1, whole.cast("string")), number)
    )


def canonical(v: ColumnOrName) -> Column:
    """Text that is equal for equal documents: keys are sorted, and numbers compare by value, so
    1, 1.0 and 1e0 are equal, and so are 10000000 and 1e7.

    Spark cannot compare, group or hash variants, so equality of documents goes
    through this text.
    """
    text = F.to_json(_col(v))
    # Only numbers with an exponent need work. They come to stand at the odd places of an array.
    pieces = F.split(F.regexp_replace(text, rf"({_TEXT})|(-?[0-9.]++E-?[0-9]++)", "$1\u0001$2\u0001"), "\u0001", -1)
    plain = F.transform(pieces, lambda piece, i: F.when((i % 2 == 1) & (piece != ""), _written_out(piece)).otherwise(piece))
    text = F.when(text.rlike("[0-9]E-?[0-9]"), F.array_join(plain, "")).otherwise(text)
    return F.regexp_replace(text, rf"({_TEXT})|(?<=[0-9])\.0(?![0-9])", "$1")
