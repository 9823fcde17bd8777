import numpy as np
import pytest

from partwise.llm.arrays import lengths_to_offsets
from partwise.llm.prefix_free import suffix_order
from tests.llm.corpus import mutate_text, generate_text


@pytest.mark.parametrize("wanted", [0, 1, 40, 3000])
def test_sorts_any_subset_of_suffixes_in_byte_order(wanted):
    texts = [
        mutate_text(generate_text(0, 200), seed, seed % 3).encode()
        for seed in range(12)
    ]
    content = b"".join(texts)
    offsets = lengths_to_offsets([len(text) for text in texts])
    positions = np.random.default_rng(wanted).choice(
        len(content), wanted, replace=False
    )
    order = suffix_order(np.frombuffer(content, np.uint8), offsets, positions)
    ends = offsets[offsets.searchsorted(positions, "right")]
    suffixes = [content[start:end] for start, end in zip(positions, ends, strict=True)]
    assert [suffixes[index] for index in order] == sorted(suffixes)
