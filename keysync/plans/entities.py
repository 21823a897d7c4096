"""The twenty synchronized entities: seventeen code lists and three assets.

Left rows come from the ERP tables (`erp_lookup`, `erp_item`, `erp_model`,
`erp_vendor`), shaped into the API's column names; right rows are the
entity's records in the landed API pages.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keysync.functions import (
    escape_spaces,
    fallback_if_empty,
    fallback_if_null,
    flag_from_enabled,
    repair_encoding,
)
from keysync.functions import prefix_by_category as _prefix
from keysync.operators.prepare import dimension_join, filter_scope, union_seed_rows
from keysync.plans.spec import ASSET, LOOKUP, EntitySpec, FieldSpec
from keysync.sources.pages import MATERIAL_RECORD, MODEL_RECORD, SUPPLIER_RECORD, LOOKUP_RECORD
from keysync.sources.tables import Catalog

SITE = "S01"

# Item categories of the material entity, and of the product (model) entity.
MATERIAL_CATEGORIES = ("RM", "HW", "LN", "TH", "GL", "PK", "FB", "ZP", "BT", "LB", "ST", "FM", "EL")
PRODUCT_CATEGORIES = ("PF", "KP", "SL", "SL_K")

# The ERP code lists behind each lookup entity, by table_name in erp_lookup.
UNIT_OF_MEASURE = "Unit of Measure"
ITEM_CATEGORY = "Item Category"
PRODUCT_GROUP = "Product Group"
BRAND = "Brand"
COLLECTION = "Collection"
SEASON = "Season"
GENDER = "Gender"
ITEM_STATUS = "Item Status"
TEMPLATE_HEADER = "Template Header"
WORK_CENTER = "Work Center"
WORK_CENTER_GROUP = "Work Center Group"
ROUTING_LINK = "Routing Link"
WIP_CODE = "WIP Code"

LOOKUP_ORDER = ("modified_at", "code")
NATIVE_LOOKUP = ("table_name", "code", "description", "parent_code", "ext_code", "enabled", "modified_at")


def lookup_rows(catalog: Catalog, table_name: str) -> DataFrame:
    """Rows of one ERP code list, as stored."""
    return catalog.erp_lookup.filter(F.col("table_name") == F.lit(table_name))


def _lookup_left(
    entity: str,
    table_name: str,
    *,
    code: Callable[[], Column] | None = None,
    description: Callable[[], Column] | None = None,
    scope: Callable[[DataFrame], DataFrame] | None = None,
    extra: dict[str, Callable[[], Column]] | None = None,
) -> Callable[[Catalog], DataFrame]:
    def build(catalog: Catalog) -> DataFrame:
        rows = lookup_rows(catalog, table_name)
        if scope is not None:
            rows = scope(rows)
        cols = [
            F.lit(entity).alias("tblcode"),
            F.lit(SITE).alias("siteid"),
            (code() if code else F.col("code")).alias("code"),
            (description() if description else F.col("description")).alias("description"),
        ]
        for name, expr in (extra or {}).items():
            cols.append(expr().alias(name))
        cols += [F.col("modified_at"), F.struct(*NATIVE_LOOKUP).alias("native")]
        return rows.select(*cols)

    return build


def material_items(catalog: Catalog) -> DataFrame:
    """ERP item rows of the material categories, as stored (a NULL category is excluded)."""
    return filter_scope(catalog.erp_item, "item_category", include=MATERIAL_CATEGORIES)


def attach_model(catalog: Catalog, items: DataFrame) -> DataFrame:
    """Add `numeromod`: the item's model number when erp_model holds it exactly, else ''.

    The model table is broadcast only when its measured size allows; above
    that the join shuffles and adaptive execution splits the partition of a
    model that holds an outsized share of items.
    """
    models = catalog.erp_model.select(F.col("model_no").alias("_model_no"))
    joined = dimension_join(items, models, "model_no", "_model_no", "left", broadcast_rows=catalog.row_count("erp_model"))
    return joined.withColumn("numeromod", F.coalesce(F.col("_model_no"), F.lit(""))).drop("_model_no")


def material_left(catalog: Catalog, with_model: bool = False) -> DataFrame:
    """ERP items of the material categories in the API's material shape.

    With `with_model`, items are joined to their model (`numeromod`); the
    comparison does not need it, so the sync attaches it only to rows it sends.
    """
    items = material_items(catalog)
    if with_model:
        items = attach_model(catalog, items)
    else:
        items = items.withColumn("numeromod", F.lit(None).cast("string"))
    return items.select(
        F.lit(SITE).alias("siteid"),
        F.lit("S01MAT").alias("defid"),
        F.lit("ASSET").alias("objtype"),
        F.col("item_no").alias("code"),
        "description",
        F.col("description_2").alias("description2"),
        F.col("no_2").alias("code2"),
        F.col("base_uom").alias("uom"),
        F.col("item_category").alias("category"),
        F.col("product_group").alias("tpmat"),
        F.col("brand_code").alias("brand"),
        F.col("collection").alias("family"),
        "season",
        F.col("item_status").alias("prstatus"),
        F.col("purch_uom").alias("purchaseuom"),
        F.col("vendor_no").alias("supplier"),
        "numeromod",
        F.lit("").alias("dropped"),
        "read_seq",
        F.struct("item_no", "read_seq").alias("native"),
    )


def model_left(catalog: Catalog) -> DataFrame:
    """ERP items of the product categories in the API's model shape (left-side rules not yet applied)."""
    items = filter_scope(catalog.erp_item, "item_category", include=PRODUCT_CATEGORIES)
    return items.select(
        F.lit(SITE).alias("siteid"),
        F.lit("S01MOD").alias("defid"),
        F.lit("ASSET").alias("objtype"),
        escape_spaces(F.col("item_no")).alias("code"),
        F.col("no_2").alias("code2"),
        fallback_if_empty(F.col("description"), F.col("item_no")).alias("description"),
        F.col("base_uom").alias("uom"),
        F.col("item_category").alias("category"),
        _prefix(F.col("item_category"), F.col("product_group")).alias("subcategory"),
        F.col("brand_code").alias("brand"),
        F.col("collection").alias("family"),
        "season",
        F.lit("").alias("gender"),
        F.col("item_status").alias("prstatus"),
        F.col("ext_item_id").cast("string").alias("ext_id"),
        "read_seq",
        F.struct("item_no", "description", "read_seq").alias("native"),
    )


def supplier_left(catalog: Catalog) -> DataFrame:
    """ERP vendors in the API's supplier shape, names decoded from stored bytes."""
    return catalog.erp_vendor.select(
        F.lit(SITE).alias("siteid"),
        F.lit("S01SUP").alias("defid"),
        F.lit("ASSET").alias("objtype"),
        F.col("vendor_no").alias("code"),
        repair_encoding(F.col("name")).alias("description"),
        "modified_at",
        F.struct("vendor_no").alias("native"),
    )


def model_name_left(catalog: Catalog) -> DataFrame:
    """The model-name code list: a fixed header row plus one row per model description."""
    spark = catalog.spark
    seed = spark.createDataFrame([("NM", "0", "NO MODEL")], "tblcode string, code string, description string")
    rows = catalog.erp_model.filter(F.col("description").isNotNull()).select(
        F.lit("NM").alias("tblcode"), F.col("description").alias("code"), F.col("description").alias("description")
    )
    return union_seed_rows(seed, rows).select(
        "tblcode", F.lit(SITE).alias("siteid"), "code", "description", F.lit(0).alias("rank")
    )


class _Scope:
    """An entity's filter on a shared ERP table, usable on a DataFrame or as a Column."""

    def __init__(self, column: str, include: tuple[str, ...] | None = None, exclude: tuple[str, ...] | None = None):
        self.column, self.include, self.exclude = column, include, exclude

    def __call__(self, df: DataFrame) -> DataFrame:
        return filter_scope(df, self.column, include=self.include, exclude=self.exclude)

    def as_column(self) -> Column:
        c = F.col(self.column)
        if self.include is not None:
            return c.isin(*self.include)
        return ~c.isin(*self.exclude) & c.isNotNull()


def _scope_column(scope) -> Column:
    return scope.as_column()


def _not(values: tuple[str, ...]) -> _Scope:
    return _Scope("code", exclude=values)


def _only(column: str, values: tuple[str, ...]) -> _Scope:
    return _Scope(column, include=values)


def _lookup(
    name: str,
    table_name: str,
    fields: tuple[FieldSpec, ...] = (),
    native_fields: tuple[tuple[str, str], ...] = (),
    native_code: Callable[[Column], Column] | None = None,
    sent: tuple[str, ...] = (),
    **kw,
) -> EntitySpec:
    code = kw.get("code")
    scope = kw.get("scope")

    def target_scope() -> Column:
        in_list = F.col("table_name") == F.lit(table_name)
        return in_list if scope is None else in_list & _scope_column(scope)

    return EntitySpec(
        target_scope=target_scope,
        target_code=code or (lambda: F.col("code")),
        write_columns=(("description", "description"), *native_fields),
        native_code=native_code,
        insert_constants=(("table_name", table_name),),
        name=name,
        kind=LOOKUP,
        route="lookup",
        left=_lookup_left(name, table_name, **kw),
        left_order=LOOKUP_ORDER,
        fields=fields,
        record_schema=LOOKUP_RECORD,
        target="erp_lookup",
        native=NATIVE_LOOKUP,
        sent=sent,
        # Lists hold few codes, so one delete is a large share of them.
        max_delete_share=0.25,
    )


def _product_group_code(shared: Column) -> Column:
    """The ERP's group code: without the prefix that its category (the record's attrc01) puts before it."""
    out = shared
    for category in PRODUCT_CATEGORIES:
        prefix = _prefix(F.lit(category), F.lit(""))
        own = (F.col("r.attrc01") == category) & (F.length(prefix) > 0) & shared.startswith(prefix)
        out = F.when(own, F.substr(shared, F.length(prefix) + 1)).otherwise(out)
    return out


UM = _lookup(
    "UM", UNIT_OF_MEASURE, (FieldSpec("attrc02"),), (("attrc02", "ext_code"),),
    extra={"attrc02": lambda: F.col("ext_code")},
)
MC = _lookup("MC", ITEM_CATEGORY, scope=_not(("PF",)))
PC = _lookup("PC", ITEM_CATEGORY, scope=_only("code", PRODUCT_CATEGORIES))
TM = _lookup(
    "TM", PRODUCT_GROUP, (FieldSpec("attrc01"),), (("attrc01", "parent_code"),),
    scope=_Scope("parent_code", exclude=("PF",)),
    extra={"attrc01": lambda: F.col("parent_code")},
)
PS = _lookup(
    "PS", PRODUCT_GROUP, (FieldSpec("attrc01"), FieldSpec("attrc02")), (("attrc01", "parent_code"),),
    native_code=_product_group_code,
    scope=_only("parent_code", PRODUCT_CATEGORIES),
    code=lambda: _prefix(F.col("parent_code"), F.col("code")),
    extra={
        "parentcode": lambda: F.lit(""),
        "dropped": lambda: F.lit("false"),
        "attrc01": lambda: F.col("parent_code"),
        "attrc02": lambda: F.col("parent_code"),
    },
)
CL = _lookup("CL", BRAND)
FM = _lookup("FM", COLLECTION, description=lambda: fallback_if_null(F.col("description"), F.col("code")))
SE = _lookup(
    "SE", SEASON, native_code=lambda c: F.translate(c, "\u00a7", " "),
    code=lambda: escape_spaces(F.col("code")),
    description=lambda: fallback_if_empty(F.col("description"), F.col("code")),
)
GE = _lookup("GE", GENDER)
MV = _lookup("MV", ITEM_STATUS)
AV = _lookup("AV", ITEM_STATUS)
MO = _lookup(
    "MO", TEMPLATE_HEADER,
    description=lambda: fallback_if_empty(F.col("description"), F.col("code")),
    sent=("dropped", "attrc02"),
    extra={"dropped": lambda: flag_from_enabled(F.col("enabled")).cast("string"), "attrc02": lambda: F.col("ext_code")},
)
FS = _lookup("FS", WORK_CENTER, sent=("dropped",), extra={"dropped": lambda: F.lit("false")})
GC = _lookup("GC", WORK_CENTER_GROUP)
FA = _lookup("FA", ROUTING_LINK, sent=("disabled",), extra={"disabled": lambda: F.lit("false")})
WI = _lookup(
    "WI", WIP_CODE, (FieldSpec("attrc01"),), (("attrc01", "ext_code"),), sent=("disabled",),
    extra={"disabled": lambda: F.lit("false"), "attrc01": lambda: F.col("ext_code")},
)
NM = EntitySpec(
    name="NM", kind=LOOKUP, route="lookup", left=model_name_left, left_order=("rank", "code"),
    record_schema=LOOKUP_RECORD, target="erp_model",
)

SUP = EntitySpec(
    name="SUP", kind=ASSET, route="supplier", left=supplier_left, left_order=("modified_at", "code"),
    record_schema=SUPPLIER_RECORD, target="erp_vendor", native=("vendor_no",),
    target_code=lambda: F.col("vendor_no"), write_columns=(("description", "name"),),
)

# Compared material fields; units, brand and category are compared on their first two characters.
MATERIAL_FIELDS = (
    FieldSpec("uom", cut=2),
    FieldSpec("brand", cut=2),
    FieldSpec("category", cut=2),
    FieldSpec("description2"),
    FieldSpec("purchaseuom", cut=2),
    FieldSpec("code2"),
)
MAT = EntitySpec(
    name="MAT", kind=ASSET, route="material", left=material_left, left_order=("read_seq",),
    fields=MATERIAL_FIELDS, record_schema=MATERIAL_RECORD, target="erp_item",
    truncate_on_insert=("uom", "brand", "category", "purchaseuom"), native=("item_no", "read_seq"),
    target_scope=lambda: F.col("item_category").isin(*MATERIAL_CATEGORIES),
    target_code=lambda: F.col("item_no"),
    write_columns=(
        ("description", "description"), ("uom", "base_uom"), ("brand", "brand_code"), ("category", "item_category"),
        ("description2", "description_2"), ("purchaseuom", "purch_uom"), ("code2", "no_2"),
    ),
    generated=("row_version",),
    reset_on_insert=("row_version", "read_seq"),
)

# Compared model fields and their rules.
MODEL_FIELDS = (
    FieldSpec("code2"),
    FieldSpec("uom", cut=2),
    FieldSpec("category", cut=2),
    FieldSpec("subcategory", cut=2),
    FieldSpec("brand", parenthesized_right=True),
    FieldSpec("family", digits=True),
    FieldSpec("season"),
    FieldSpec("prstatus", token=True),
    FieldSpec("ext_id"),
)
MOD = EntitySpec(
    name="MOD", kind=ASSET, route="model", left=model_left, left_order=("read_seq",),
    fields=MODEL_FIELDS, record_schema=MODEL_RECORD, target="erp_item",
    truncate_on_insert=("uom", "category", "purchaseuom", "subcategory"), native=("item_no", "read_seq"),
    target_scope=lambda: F.col("item_category").isin(*PRODUCT_CATEGORIES),
    target_code=lambda: escape_spaces(F.col("item_no")),
    native_code=lambda c: F.translate(c, "\u00a7", " "),
    write_columns=(
        ("description", "description"), ("code2", "no_2"), ("uom", "base_uom"), ("category", "item_category"),
        ("subcategory", "product_group"), ("brand", "brand_code"), ("family", "collection"), ("season", "season"),
        ("prstatus", "item_status"), ("ext_id", "ext_item_id"),
    ),
    generated=("row_version",),
    reset_on_insert=("row_version", "read_seq"),
)

# Every entity, in the order a full sync runs them.
ENTITIES: tuple[EntitySpec, ...] = (
    UM, MC, PC, TM, PS, CL, FM, SE, GE, MV, AV, NM, MO, FS, GC, FA, WI, SUP, MAT, MOD,
)
BY_NAME = {e.name: e for e in ENTITIES}

# Which sending profile each entity's outbound rows use; unknown entities go to the supplier profile.
ROUTES = {e.name: e.route for e in ENTITIES}


def route_of(entity: Column) -> Column:
    """Sending profile of an entity code; anything unknown is sent as a supplier."""
    out = None
    for name, route in ROUTES.items():
        out = F.when(entity == F.lit(name), F.lit(route)) if out is None else out.when(entity == F.lit(name), F.lit(route))
    return out.otherwise(F.lit("supplier"))


ASSETS = tuple(e.name for e in ENTITIES if e.kind == ASSET)


def definition_id(entity: Column) -> Column:
    """The definition that a request for an asset's records names; NULL for code lists."""
    return F.when(entity.isin(*ASSETS), F.concat(F.lit(SITE), entity))


def requested_fields(entity: Column) -> Column:
    """The further fields that a request for a code list names, joined by commas; NULL for assets, which come whole."""
    out = F.when(entity.isin(*ASSETS), F.lit(None).cast("string"))
    for e in ENTITIES:
        if e.kind == LOOKUP and e.fields:
            out = out.when(entity == F.lit(e.name), F.lit(",".join(e.field_names)))
    return out.otherwise(F.lit(""))
