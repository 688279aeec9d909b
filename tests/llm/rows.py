"""Odd documents that every text operator has to take; all made up."""

LONG = "word " * 30_000

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, fp int, part string"

ODD = [
    (1, None, "en", "a", 0, 1, "x"),
    (2, "", None, "a", None, 1, "x"),
    (3, " \n\t", "en", None, 3, 1, None),
    (4, "One two three four", "en", "b", 18, 1, "x"),
    (5, "one TWO three four", "en", "b", 18, 1, "x"),
    (6, "one two three four", "en", None, 18, 1, "x"),
    (6, "one two three four", "en", None, 18, 1, "x"),
    (7, "Éa", "fr", "c", 2, 1, "x"),
    (8, "éa", "fr", "c", 2, 1, "x"),
    (9, LONG, "en", "a", len(LONG), 1, "x"),
    (None, "no id", "en", "a", 5, 1, "x"),
]


def odd(spark):
    return spark.createDataFrame(ODD, SCHEMA)


def none(spark):
    return spark.createDataFrame([], SCHEMA)
