"""Declared schemas of the inputs and tables.

Schemas are declared rather than inferred: inference costs a pass over the
data and would turn every word of an inverted abstract index into a field.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Catalogue work record as delivered, without the delivery columns.
CATALOG_RECORD_DDL = (
    "id string, doi string, title string, type string, publication_year int, "
    "primary_location struct<source:struct<id:string,display_name:string,type:string>,is_oa:boolean>, "
    "authorships array<string>, license string, cited_by_count bigint, referenced_works array<string>, "
    "grants array<string>, biblio struct<volume:string,issue:string,first_page:string,last_page:string>, "
    "is_paratext boolean, abstract_inverted_index map<string,array<int>>, institutions_distinct_count bigint, "
    "open_access struct<is_oa:boolean,oa_status:string>"
)

# The catalogue works table: the record plus when it changed and the
# partition it arrived in.
CATALOG_WORKS_DDL = CATALOG_RECORD_DDL + ", updated timestamp, updated_date date"

# Output of the classifier.
CLASSIFICATION_DDL = "openalex_id string, doi string, is_research boolean, proba double"
CLASSIFICATION_DESCRIPTION = "Document Type Classification"

_DATE = "struct<`date-parts`:array<array<string>>>"
_STAMPED_DATE = "struct<`date-parts`:array<array<string>>,`date-time`:string,timestamp:bigint>"

# A registry work as the envelope files carry it, under the source's keys.
REGISTRY_ITEM_DDL = (
    "DOI string, URL string, title array<string>, subtitle array<string>, `container-title` array<string>, "
    "ISSN array<string>, ISBN array<string>, archive array<string>, abstract variant, type string, "
    "member string, publisher string, `is-referenced-by-count` bigint, `reference-count` bigint, "
    f"`references-count` bigint, issued {_DATE}, `published-print` {_DATE}, `published-online` {_DATE}, "
    f"created {_STAMPED_DATE}, deposited {_STAMPED_DATE}, indexed {_STAMPED_DATE}, "
    "author array<struct<ORCID:string,`authenticated-orcid`:boolean,given:string,family:string,sequence:string,"
    "affiliation:array<struct<name:string,id:array<struct<id:string,`id-type`:string,`asserted-by`:string>>>>>>, "
    f"license array<struct<URL:string,`content-version`:string,`delay-in-days`:bigint,start:{_DATE}>>, "
    "funder array<struct<DOI:string,name:string,award:array<string>,`doi-asserted-by`:string>>, "
    f"`journal-issue` struct<issue:string,`published-online`:{_DATE},`published-print`:{_DATE}>, "
    "reference array<struct<key:string,DOI:string,`doi-asserted-by`:string,unstructured:string,year:string>>, "
    f"`update-to` array<struct<DOI:string,type:string,label:string,updated:{_DATE}>>, "
    "subject array<string>, page string, volume string, issue string, language string"
)

# The normalised works table, in the order of the published table schema.
WORKS_TABLE_DDL = (
    "doi string, isbn array<string>, issn string, url string, abstract boolean, accepted date, approved date, "
    "author array<struct<orcid:string,affiliation:array<struct<acronym:array<string>,name:string,"
    "id:array<struct<id:string,id_type:string,asserted_by:string>>,place:array<string>,department:array<string>>>,"
    "authenticated_orcid:boolean,family:string,given:string,name:string,sequence:string,suffix:string>>, "
    "created date, deposited date, edition_number string, "
    "funder array<struct<doi:string,award:array<string>,doi_asserted_by:string,name:string>>, indexed date, "
    "institution array<struct<acronym:array<string>,department:array<string>,name:string,"
    "id:array<struct<id:string,id_type:string,asserted_by:string>>,place:array<string>>>, "
    "is_referenced_by_count bigint, isbn_type array<struct<type:string,value:string>>, "
    "issn_type array<struct<type:string,value:string>>, issue string, issued date, "
    "journal_issue struct<issue:string,published_print:date,published_online:date>, language string, "
    "license array<struct<url:string,content_version:string,delay_in_days:bigint,start:date>>, "
    "link array<struct<url:string,content_type:string,content_version:string,intended_application:string>>, "
    "member bigint, original_title array<string>, page string, posted date, published date, "
    "published_online date, published_print date, publisher string, publisher_location string, "
    "reference array<struct<doi:string,isbn:string,issn:string,article_title:string,author:string,"
    "component:string,doi_asserted_by:string,edition:string,first_page:string,isbn_type:string,"
    "issn_type:string,issue:string,journal_title:string,key:string,series_title:string,"
    "standard_designator:string,standards_body:string,unstructured:string,volume:string,volume_title:string,"
    "year:string>>, reference_count bigint, references_count bigint, "
    "review struct<competing_interest_statement:string,language:string,recommendation:string,revision:string,"
    "revision_round:string,running_number:string,stage:string,type:string>, subject array<string>, "
    "subtitle array<string>, subtype string, title string, type string, "
    "update_to array<struct<doi:string,label:string,type:string,updated:date>>, volume string"
)

# Rows of a classification export file.
EXPORT_DDL = "work_id string, doi string, title string, is_research boolean, proba double"


def struct_of(ddl: str) -> T.StructType:
    """``StructType`` of a DDL column list."""
    return T._parse_datatype_string(ddl)


# Warehouse type names of a schema file, matched case-insensitively.
SCHEMA_FILE_TYPES = {
    "string": T.StringType(),
    "integer": T.LongType(),
    "int64": T.LongType(),
    "float": T.DoubleType(),
    "float64": T.DoubleType(),
    "numeric": T.DecimalType(38, 9),
    "boolean": T.BooleanType(),
    "bool": T.BooleanType(),
    "date": T.DateType(),
    "timestamp": T.TimestampType(),
    "datetime": T.TimestampNTZType(),
    "bytes": T.BinaryType(),
}


def struct_from_fields(fields: list[dict]) -> T.StructType:
    """``StructType`` of a schema file's field list.

    Each field is ``{name, type, mode?, fields?, description?}``; ``RECORD``
    (or ``STRUCT``) nests ``fields``, mode ``REPEATED`` makes an array, and a
    description becomes the field's comment. Every field is nullable: the
    files mark none ``REQUIRED``, and a ``REQUIRED`` field is read as nullable
    too, so a load never fails on a missing value.
    """
    out = []
    for f in fields:
        kind = f["type"].lower()
        if kind in ("record", "struct"):
            dtype: T.DataType = struct_from_fields(f.get("fields", []))
        elif kind in SCHEMA_FILE_TYPES:
            dtype = SCHEMA_FILE_TYPES[kind]
        else:
            raise ValueError(f"unknown type {f['type']!r} of field {f['name']!r}")
        if f.get("mode", "NULLABLE").upper() == "REPEATED":
            dtype = T.ArrayType(dtype)
        metadata = {"comment": f["description"]} if f.get("description") else {}
        out.append(T.StructField(f["name"], dtype, True, metadata))
    return T.StructType(out)


def struct_from_schema_file(path: str) -> T.StructType:
    """``StructType`` of a JSON schema file (a list of fields), read on the driver."""
    import json

    with open(path, encoding="utf-8") as handle:
        return struct_from_fields(json.load(handle))


def undeclared_fields(source: T.DataType, declared: T.DataType, prefix: str = "") -> list[str]:
    """Dotted paths of fields in ``source`` that ``declared`` does not name, at any depth."""
    if isinstance(source, T.ArrayType) and isinstance(declared, T.ArrayType):
        return undeclared_fields(source.elementType, declared.elementType, prefix)
    if isinstance(source, T.MapType) and isinstance(declared, T.MapType):
        return undeclared_fields(source.valueType, declared.valueType, prefix)
    if not (isinstance(source, T.StructType) and isinstance(declared, T.StructType)):
        return []
    known = {f.name: f.dataType for f in declared.fields}
    out = []
    for f in source.fields:
        if f.name not in known:
            out.append(prefix + f.name)
        else:
            out.extend(undeclared_fields(f.dataType, known[f.name], f"{prefix}{f.name}."))
    return out


# Keys that the source writes in upper case.
_UPPER_KEYS = ("doi", "url", "isbn", "orcid", "issn")


def works_item_schema() -> T.StructType:
    """A registry work under the source's keys, with every field that the works table holds.

    Derived from the table: names go back to the source's spelling and dates to their
    parts. Fields that the item schema above declares keep its types.
    """
    def source(dtype: T.DataType) -> T.DataType:
        if isinstance(dtype, T.DateType):
            return struct_of(f"d {_DATE}").fields[0].dataType
        if isinstance(dtype, T.ArrayType):
            return T.ArrayType(source(dtype.elementType))
        if isinstance(dtype, T.StructType):
            return T.StructType([T.StructField(
                f.name.upper() if f.name in _UPPER_KEYS else f.name.replace("_", "-"), source(f.dataType)) for f in dtype.fields])
        return dtype

    def merged(known: T.DataType, more: T.DataType) -> T.DataType:
        if isinstance(known, T.ArrayType) and isinstance(more, T.ArrayType):
            return T.ArrayType(merged(known.elementType, more.elementType))
        if isinstance(known, T.StructType) and isinstance(more, T.StructType):
            other = {f.name: f.dataType for f in more.fields}
            own = [T.StructField(f.name, merged(f.dataType, other.pop(f.name, f.dataType))) for f in known.fields]
            return T.StructType(own + [T.StructField(n, t) for n, t in other.items()])
        return known

    return merged(struct_of(REGISTRY_ITEM_DDL), source(struct_of(WORKS_TABLE_DDL)))
