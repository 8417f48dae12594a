"""Documents in flat token files, whose ends fall anywhere among the blocks."""

import numpy as np
import pytest

from ledgerlens.llm import token_counts


@pytest.mark.parametrize("block_tokens", [1, 3, 7, 1000])
def test_lengths_whatever_the_blocks(spark, tmp_path, block_tokens):
    lengths = {"a": [3, 0, 11, 1], "b": [5], "c": [0, 0], "d": [2, 4]}
    for name, sizes in lengths.items():
        ids = np.concatenate([np.append(np.full(n, 7), 99) for n in sizes]).astype("<u2")
        (tmp_path / name).write_bytes(ids[: -1 if name == "d" else None].tobytes())
    (tmp_path / "empty").write_bytes(b"")
    rows = token_counts.count_tokens(spark, f"file://{tmp_path}", 99, block_tokens=block_tokens).collect()
    got = {}
    for r in sorted(rows):
        got.setdefault(r.file.rpartition("/")[2], []).append(r.n_tokens)
        assert r.document == len(got[r.file.rpartition("/")[2]]) - 1
    assert got == lengths
