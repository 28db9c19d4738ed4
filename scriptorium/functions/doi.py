"""DOI rules shared by the classifier and the registry reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters stripped from the front of a catalogue DOI by the classifier.
# The classifier strips by character set, not by exact prefix.
RESOLVER_CHARS = "https://doi.org/"

# Prefixes removed (once, after lower-casing) when catalogue DOIs are matched
# against registry DOIs.
RESOLVER_PREFIXES_PATTERN = r"^(https://doi\.org/|http://dx\.doi\.org/|doi:)"


def strip_doi_prefix(doi: Column) -> Column:
    """Remove leading characters that belong to the set of ``RESOLVER_CHARS``.

    Null stays null and ``''`` stays ``''``. ``http://dx.doi.org/10.1/x``
    becomes ``x.doi.org/10.1/x`` because ``x`` is the first character outside
    the set.
    """
    return F.ltrim(doi, F.lit(RESOLVER_CHARS))


def registry_doi_key(doi: Column) -> Column:
    """Key of a registry DOI: the DOI lower-cased."""
    return F.lower(doi)


def catalog_doi_key(doi: Column) -> Column:
    """Key of a catalogue DOI for matching against the registry.

    Lower-cases, removes one leading resolver prefix and turns an empty
    result into null, so that null and ``''`` never match.
    """
    key = F.regexp_replace(F.lower(doi), RESOLVER_PREFIXES_PATTERN, "")
    return F.when(F.length(key) > 0, key)
