"""A lexicon that maps words to token ids, stored as a minimal acyclic finite-state transducer (FST).

Words share the arcs of their common prefixes. Each id is emitted on the earliest arc that determines it,
so words with the same suffix and remaining output also share their suffix states (Mihov and Maurel, "Direct
construction of minimal acyclic subsequential transducers", 2000).
"""

import os
from collections.abc import Mapping
from itertools import groupby

import numpy as np
import pyarrow as pa

from claimtrail.llm.ragged import Ragged

_END_OF_WORD = 256
_ALPHABET_SIZE = 257
_ARC_SCHEMA = pa.schema(
    {"key": pa.int64(), "target": pa.int64(), "output": pa.large_list(pa.int32())}
)

_TokenIds = tuple[int, ...]


def compile_lexicon(entries: Mapping[bytes, _TokenIds]) -> bytes:
    """Compile ``entries`` into a transducer, serialized as an Arrow file of arcs sorted by state and symbol."""
    states: dict[tuple[tuple[int, _TokenIds, int], ...], int] = {(): 0}

    def build_state(
        words: list[tuple[_TokenIds, _TokenIds]], depth: int, emitted_count: int
    ) -> int:
        """Return the state after the first ``depth`` symbols of ``words``, deduplicating states with equal arcs."""
        arcs = []
        for symbol, group in groupby(words, lambda entry: entry[0][depth]):
            branch_words = list(group)
            output_prefix = os.path.commonprefix([ids for _, ids in branch_words])
            target = (
                0
                if symbol == _END_OF_WORD
                else build_state(branch_words, depth + 1, len(output_prefix))
            )
            arcs.append((symbol, output_prefix[emitted_count:], target))
        return states.setdefault(tuple(arcs), len(states))

    build_state(
        sorted(((*word, _END_OF_WORD), ids) for word, ids in entries.items()), 0, 0
    )
    rows = [
        {"key": state * _ALPHABET_SIZE + symbol, "target": target, "output": output}
        for arcs, state in states.items()
        for symbol, output, target in arcs
    ]
    sink = pa.BufferOutputStream()
    with pa.ipc.new_file(sink, _ARC_SCHEMA) as writer:
        writer.write_batch(pa.RecordBatch.from_pylist(rows, _ARC_SCHEMA))
    return sink.getvalue().to_pybytes()


class Lexicon:
    """A compiled transducer, memory-mapped so that all workers on a machine share one copy."""

    def __init__(self, path: str) -> None:
        arcs = pa.ipc.open_file(pa.memory_map(path)).get_batch(0)
        self._keys = arcs["key"].to_numpy()
        self._targets = arcs["target"].to_numpy()
        self._outputs = arcs["output"]
        self.state_count = int(self._keys.max(initial=0)) // _ALPHABET_SIZE + 1

    def look_up(self, words: Ragged) -> Ragged:
        """Return each word's token ids, which are empty for unknown words. Traversal is vectorized across words."""
        symbols = Ragged(words.values.astype(np.int16), words.offsets).ended_with(
            _END_OF_WORD
        )
        active = np.arange(len(words) if len(self._keys) else 0)
        # The start state is built last, so it has the highest id.
        states = np.full(len(active), self.state_count - 1)
        positions = symbols.offsets[active]
        steps = [(active[:0], active[:0])]
        is_accepted = np.zeros(len(words), bool)
        while len(active):
            keys = states * _ALPHABET_SIZE + symbols.values[positions]
            arcs = np.searchsorted(self._keys, keys).clip(max=len(self._keys) - 1)
            has_arc = self._keys[arcs] == keys
            active = active[has_arc]
            arcs = arcs[has_arc]
            positions = positions[has_arc]
            steps.append((active, arcs))
            has_next = symbols.values[positions] != _END_OF_WORD
            is_accepted[active[~has_next]] = True
            active = active[has_next]
            states = self._targets[arcs[has_next]]
            positions = positions[has_next] + 1

        word_indices, arcs = map(np.concatenate, zip(*steps))
        emits_output = is_accepted[word_indices] & (
            np.diff(self._outputs.offsets)[arcs] > 0
        )
        paths = Ragged.gathered(
            [(word_indices[emits_output], arcs[emits_output])], len(words)
        )
        return Ragged.of_lists(self._outputs.take(paths.values)).joined(paths.offsets)
