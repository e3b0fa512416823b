"""Interest labels and their integer codes."""

from pyspark.sql import Column, functions as F

# The three interest classes, in code order: low is 0, medium 1, high 2.
CLASSES = ["low", "medium", "high"]


def interest_code(col: str | Column = "interest_level", strict: bool = False) -> Column:
    """0, 1 or 2 for exactly ``low``, ``medium`` or ``high``; NULL for anything else.

    Matching is exact: other case, surrounding white space, empty text and NULL
    get no code, so bad labels are never guessed. With ``strict`` an unknown
    label fails the job instead, for inputs that must already be clean.
    """
    c = F.col(col) if isinstance(col, str) else col
    expr = F.when(c == F.lit(CLASSES[0]), F.lit(0))
    for code, name in enumerate(CLASSES[1:], start=1):
        expr = expr.when(c == F.lit(name), F.lit(code))
    if strict:
        expr = expr.otherwise(F.raise_error(F.concat(F.lit("unknown interest label: "),
                                                     F.coalesce(c, F.lit("NULL")))))
    return expr.cast("int")


def is_labelled(col: str | Column = "interest_level") -> Column:
    """True when the label is exactly one of the three classes."""
    return interest_code(col).isNotNull()


def one_hot(code: str | Column = "interest_code") -> list[Column]:
    """One 0/1 column per class, named ``is_<class>``, in class order."""
    c = F.col(code) if isinstance(code, str) else code
    return [(c == F.lit(i)).cast("int").alias(f"is_{name}") for i, name in enumerate(CLASSES)]
