"""Batches reach the text operators in small pieces."""

import pyarrow as pa

from rmaledger.llm.pieces import pieces


def test_pieces_are_small_and_hold_every_row_in_order():
    # Made-up texts: many short ones, and one that is larger than a piece may be.
    texts = [f"text {k} " * 50 for k in range(5000)]
    texts[3000] = "long " * 300_000
    batch = pa.RecordBatch.from_arrays([pa.array(range(5000)), pa.array(texts)], ["id", "text"])
    found = list(pieces([batch, batch.slice(0, 0), batch.slice(10, 20)]))
    assert [i for part in found for i in part.column("id").to_pylist()] == [*range(5000), *range(10, 30)]
    assert all(len(part) == 1 or (len(part) <= 1000 and part.nbytes <= 1 << 20) for part in found)
    assert sum(len(part) == 1 for part in found) == 1


def test_pieces_of_a_column():
    column = pa.array(["a", None, "", "b"] * 100)
    found = list(pieces([column], 150))
    assert [len(part) for part in found] == [150, 150, 100]
    assert pa.concat_arrays(found).equals(column)
