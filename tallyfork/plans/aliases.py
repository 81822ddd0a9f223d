"""Site aliases adopted for an output directory, supplementing the manually maintained alias list."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyfork.plans.ledger import Ledger
from tallyfork.schemas import LOCATION_ALIASES, conform_to_schema
from tallyfork.sources.results import Results

_ADOPTED_ALIASES_TABLE = "adopted_aliases"


def adopt_aliases(aliases: DataFrame, store: Results) -> None:
    """Publish a new version of adopted_aliases with `aliases` added. Existing mappings aren't overwritten."""
    adopted = conform_to_schema(aliases, LOCATION_ALIASES).dropna()
    if _ADOPTED_ALIASES_TABLE in store:
        adopted = _append_new_aliases(
            store.read(_ADOPTED_ALIASES_TABLE, LOCATION_ALIASES), adopted
        )
    store.save(_ADOPTED_ALIASES_TABLE, adopted)


def with_adopted_aliases(ledger: Ledger, store: Results) -> Ledger:
    """Return the ledger with the store's adopted aliases added. Manual aliases take precedence on conflict."""
    if _ADOPTED_ALIASES_TABLE not in store:
        return ledger
    manual_aliases = ledger.tables["location_aliases"]
    return ledger.with_tables(
        location_aliases=_append_new_aliases(
            manual_aliases, store.read(_ADOPTED_ALIASES_TABLE, LOCATION_ALIASES)
        )
    )


def _append_new_aliases(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    return existing.unionByName(
        incoming.join(existing.dropna(), "location_name", "left_anti")
    )
