"""A Patricia trie that deduplicates byte strings within a task, spilling subtrees when it exceeds its memory limit."""

from __future__ import annotations

import uuid
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from os.path import commonprefix

import pyarrow as pa
from pyarrow.fs import FileSystem

# Length of the hash prefix on each key, which keeps the subtrees roughly balanced.
HASH_BYTES = 8
_NODE_BYTES = 300
_SCHEMA = pa.schema(
    {"content": pa.binary(), "smallest": pa.int64(), "copies": pa.int64()}
)


@dataclass(slots=True)
class Terminal:
    """A leaf node holding a full key, its minimum id (if any) and its occurrence count."""

    content: bytes
    smallest: int | None
    copies: int


@dataclass(slots=True)
class _Branch:
    """An internal node for the prefix ``content``, with children keyed by next byte (empty if the key ends here)."""

    content: bytes
    children: dict[bytes, _Branch | Terminal]


class RadixTrie:
    """A compressed radix trie of keys that all begin with ``prefix``."""

    def __init__(self, prefix: bytes = b"") -> None:
        self._root = _Branch(prefix, {})
        self.subtree_bytes: Counter[bytes] = Counter()
        self.total_bytes = 0

    def insert(self, entry: Terminal) -> None:
        """Insert an entry, or merge it into the existing terminal with the same key."""
        key, parent = entry.content, self._root
        while (
            node := parent.children.get(edge := _get_edge_label(key, parent))
        ) is not None:
            if isinstance(node, Terminal) and node.content == key:
                node.smallest = min(
                    (x for x in (node.smallest, entry.smallest) if x is not None),
                    default=None,
                )
                node.copies += entry.copies
                return
            if isinstance(node, Terminal) or not key.startswith(node.content):
                branch = parent.children[edge] = _Branch(
                    commonprefix([key, node.content]), {}
                )
                branch.children[_get_edge_label(node.content, branch)] = node
                node = branch
            parent = node
        parent.children[edge] = entry
        self.subtree_bytes[_get_edge_label(key, self._root)] += len(key) + _NODE_BYTES
        self.total_bytes += len(key) + _NODE_BYTES

    def pop(self, edge: bytes) -> list[Terminal]:
        """Detach one subtree of the root and return its terminals."""
        self.total_bytes -= self.subtree_bytes.pop(edge)
        terminals = []
        stack = [self._root.children.pop(edge)]
        while stack:
            node = stack.pop()
            if isinstance(node, Terminal):
                terminals.append(node)
            else:
                stack.extend(node.children.values())
        return terminals


def merge_duplicate_keys(
    entries: Iterable[Terminal], max_bytes: int, spill_uri: str, prefix: bytes = b""
) -> Iterator[Terminal]:
    """Yield one terminal per distinct key, limiting memory use to roughly ``max_bytes``.

    Whenever the trie exceeds the limit, its largest subtree is spilled to the ``spill_uri`` directory.
    Subtrees have disjoint keys, so each spilled subtree is then merged recursively on its own.
    """
    trie = RadixTrie(prefix)
    spill_files = defaultdict(list)
    for entry in entries:
        trie.insert(entry)
        while (
            trie.total_bytes > max_bytes
            and len(trie.subtree_bytes) > 1
            and len(prefix) < HASH_BYTES
        ):
            [(edge, _)] = trie.subtree_bytes.most_common(1)
            spill_files[edge].append(_spill(trie.pop(edge), spill_uri))
    for edge in list(trie.subtree_bytes):
        if edge in spill_files:
            spill_files[edge].append(_spill(trie.pop(edge), spill_uri))
        else:
            yield from trie.pop(edge)
    for edge, uris in spill_files.items():
        yield from merge_duplicate_keys(
            _read_spill_files(uris), max_bytes, spill_uri, prefix + edge
        )


def to_batch(terminals: list[Terminal]) -> pa.RecordBatch:
    """Convert terminals to an Arrow record batch."""
    return pa.record_batch(
        [[getattr(terminal, name) for terminal in terminals] for name in _SCHEMA.names],
        schema=_SCHEMA,
    )


def from_batch(batch: pa.RecordBatch) -> Iterator[Terminal]:
    """Iterate over the terminals in a record batch created by :func:`to_batch`."""
    return map(Terminal, *(batch[name].to_pylist() for name in _SCHEMA.names))


def _get_edge_label(key: bytes, branch: _Branch) -> bytes:
    depth = len(branch.content)
    return key[depth : depth + 1]


def _spill(terminals: list[Terminal], folder_uri: str) -> str:
    uri = f"{folder_uri}/{uuid.uuid4().hex}.arrow"
    fs, path = FileSystem.from_uri(uri)
    with fs.open_output_stream(path) as file, pa.ipc.new_stream(
        file, _SCHEMA
    ) as writer:
        writer.write_batch(to_batch(terminals))
    return uri


def _read_spill_files(uris: list[str]) -> Iterator[Terminal]:
    for fs, path in map(FileSystem.from_uri, uris):
        with fs.open_input_stream(path) as file:
            for batch in pa.ipc.open_stream(file):
                yield from from_batch(batch)
