import pytest

from repeatbuyer.llm import near_duplicates
from tests.llm.corpus import write_table


@pytest.fixture
def data_with(tmp_path):
    """Return a function that writes the given tables to a temporary data directory."""

    def write_tables(**tables):
        for name, rows in tables.items():
            write_table(tmp_path, name, rows)
        return str(tmp_path)

    return write_tables


@pytest.fixture
def tiled_texts(monkeypatch):
    """How many texts each search for near duplicates has sent to tiles across blocks."""
    original_tiles = near_duplicates._tiles
    counts = []

    def tiles_spy(candidates, block_texts, across_blocks):
        tiles_df = original_tiles(candidates, block_texts, across_blocks)
        if across_blocks:
            counts.append(tiles_df.count())
        return tiles_df

    monkeypatch.setattr(near_duplicates, "_tiles", tiles_spy)
    return counts
