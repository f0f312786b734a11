import numpy as np
import pyarrow as pa

from tripcast.llm.text_arrays import whole_runs


def test_portions_never_part_equal_keys():
    rng = np.random.default_rng(4)
    keys = np.sort(np.concatenate([rng.integers(0, 60, 300), np.full(200, 30)]))
    for cuts in ([], [1], [0, 0, 7, 250, 499], range(0, 500, 3), np.flatnonzero(np.diff(keys)) + 1):
        edges = [0, *cuts, 500]
        batches = [pa.record_batch({"key": keys[a:b], "n": np.arange(a, b)}) for a, b in zip(edges[:-1], edges[1:])]
        for enough in (1, 400, 10**6):
            portions = list(whole_runs(iter(batches), "key", enough))
            assert np.concatenate([p.column("n").to_numpy() for p in portions]).tolist() == list(range(500))
            assert all(a.column("key")[-1] != b.column("key")[0] for a, b in zip(portions[:-1], portions[1:]))
    assert list(whole_runs(iter([]), "key", 1)) == []
