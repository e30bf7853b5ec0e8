"""Defaults shared by the jobs: the published columns and object constants."""

from __future__ import annotations

# Source columns published as object content, in publishing order. The
# source spells the taxonomic order column ``order_``; it is published as
# ``order``. Every other column keeps its name.
PUBLISHED_COLUMNS: tuple[tuple[str, str], ...] = (
    ("recordKey", "recordKey"),
    ("datasetKey", "datasetKey"),
    ("basisOfRecord", "basisOfRecord"),
    ("publishingorgkey", "publishingorgkey"),
    ("datasetName", "datasetName"),
    ("publisher", "publisher"),
    ("kingdomKey", "kingdomKey"),
    ("phylumKey", "phylumKey"),
    ("classKey", "classKey"),
    ("orderKey", "orderKey"),
    ("familyKey", "familyKey"),
    ("genusKey", "genusKey"),
    ("speciesKey", "speciesKey"),
    ("acceptedTaxonKey", "acceptedTaxonKey"),
    ("taxonKey", "taxonKey"),
    ("scientificName", "scientificName"),
    ("acceptedScientificName", "acceptedScientificName"),
    ("kingdom", "kingdom"),
    ("phylum", "phylum"),
    ("order_", "order"),
    ("family", "family"),
    ("genus", "genus"),
    ("species", "species"),
    ("genericName", "genericName"),
    ("specificEpithet", "specificEpithet"),
    ("taxonRank", "taxonRank"),
    ("typeStatus", "typeStatus"),
    ("preparations", "preparations"),
    ("decimalLatitude", "decimalLatitude"),
    ("decimalLongitude", "decimalLongitude"),
    ("countryCode", "countryCode"),
    ("year", "year"),
    ("month", "month"),
    ("day", "day"),
    ("eventDate", "eventDate"),
    ("recordNumber", "recordNumber"),
    ("fieldNumber", "fieldNumber"),
    ("occurrenceID", "occurrenceID"),
    ("otherCatalogNumbers", "otherCatalogNumbers"),
    ("institutionCode", "institutionCode"),
    ("collectionCode", "collectionCode"),
    ("catalogNumber", "catalogNumber"),
    ("recordedBy", "recordedBy"),
    ("ext_multimedia", "ext_multimedia"),
)

# Spark SQL type of each source column, checked before a job starts.
SOURCE_TYPES: dict[str, str] = {
    "recordKey": "bigint",
    "kingdomKey": "int", "phylumKey": "int", "classKey": "int", "orderKey": "int",
    "familyKey": "int", "genusKey": "int", "speciesKey": "int",
    "acceptedTaxonKey": "int", "taxonKey": "int",
    "decimalLatitude": "double", "decimalLongitude": "double",
    "year": "int", "month": "int", "day": "int",
    "eventDate": "bigint",
}

# Column that holds the source's own record id, the local part of a handle.
RECORD_KEY = "recordKey"
# Column that holds the epoch-millisecond event date rendered as text.
EVENT_DATE = "eventDate"
# The basis of record that marks a preserved specimen.
SPECIMEN_BASIS = "PRESERVED_SPECIMEN"

# Object constants of a bulk load: handle prefix, object type, acting user,
# creation time in epoch ms and transaction id.
HANDLE_PREFIX = "20.5000.123.TEST"
OBJECT_TYPE = "Occurrence"
LOAD_USER = "admin"
LOAD_TIME_MS = 1643375628829
LOAD_TXN_ID = 1643375628829011

# Handle prefix of objects imported from archives.
ARCHIVE_HANDLE_PREFIX = "test"

# Index document defaults: the builder version marker and the sort-field cut.
INDEX_VERSION = "v1"
SORT_LIMIT = 1024

# Salt modulus of the object table and the number of index writers.
DEFAULT_MODULUS = 3
INDEX_WRITERS = 80


def source_type(column: str) -> str:
    """Spark SQL type of a source column; text unless listed."""
    return SOURCE_TYPES.get(column, "string")
