import pytest

# Made-up documents: copies, near copies, shared lines, nulls, repeated rows and odd white space.
PROSE = [" ".join(f"{w}{(i * 7 + n) % 23}" for n, w in enumerate("ane bor cit dul efa gim hol".split() * 12)) for i in range(6)]
SHARED = "This line of the notice stands in many documents."
ROWS = [
    (1, PROSE[0]), (2, PROSE[0]), (3, PROSE[0].replace("ane0", "zzz", 1)), (4, f"{PROSE[1]}\n{SHARED}\n"),
    (5, f"  {SHARED.upper()} \n{PROSE[2]}"), (6, f"{SHARED}\nshort\n\nshort"), (6, f"{SHARED}\nshort\n\nshort"), (7, None), (8, ""),
    (9, " \t\n "), (10, "one two"), (11, "One\x0bTWO"), (None, PROSE[0]), (12, f"{PROSE[3]} {PROSE[1]}"), (13, "é" * 150 + PROSE[4][:120]),
    (14, "x" * 400), (15, f"Ünï {PROSE[5]}\r\n{PROSE[5]}"), (16, "a  b\n c <|endoftext|> \x1c d"),
]


@pytest.fixture(scope="session")
def documents(spark):
    """The documents with further columns, some of them named like columns of results."""
    return spark.createDataFrame([(*r, "en", None, 5) for r in ROWS],
                                 "doc_id long, text string, n string, key string, n_lines int").repartition(3).cache()


@pytest.fixture(scope="session")
def no_documents(documents):
    return documents.limit(0)


@pytest.fixture(scope="session")
def rows():
    return ROWS
