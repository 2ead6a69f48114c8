"""Small made-up documents with odd rows, for the tests of this folder."""

SCHEMA = "doc_id bigint, text string, source string, row string, size int, score int"
LONG = "an endless tale " * 30_000

ROWS = [
    (1, "the quick brown fox jumps over the lazy dog", "web", "x", 1, 1),
    (2, "the quick  brown fox\njumps over the lazy dog ", "web", "x", 2, 2),
    (3, "The quick brown fox jumps over the lazy dog", None, "y", 3, 3),
    (4, None, "books", None, None, None),
    (5, "", "books", "z", 5, 5),
    (6, " \t\r\n", None, "z", 6, 6),
    (7, "été à la plage 🏖️ <|endoftext|> it's 2024", "web", "z", 7, 7),
    (8, LONG, "code", "long", 8, 8),
    (9, "one", "code", "short", 9, 9),
    (9, "one", "code", "short", 9, 9),
    (10, "one two", "code", "no-break space is no white space here", 9, 9),
]


def make(spark, rows=ROWS):
    return spark.createDataFrame(rows, SCHEMA)
