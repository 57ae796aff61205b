"""Controlled vocabularies: resolving values to term IDs, matching names,
printing references, and creating or updating terms.

A value resolves in a set of vocabularies V as follows:

* all digits: that term ID, if the term belongs to V;
* ``http://`` or ``https://``: the term of V whose URI equals it;
* ``vocab:rest`` with ``vocab`` in V: a name match of ``rest`` in ``vocab``;
* otherwise a name match in any vocabulary of V.

Names match on ``normalize_name`` of both sides. Ties go to the lowest term
ID and are flagged as ambiguous. The lookup is built from the (small,
fixed-size) terms table with one aggregation, so every key occurs once and
the join never multiplies data rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.functions.text import all_digits, blank_to_null, clean_cell, col, normalize_name, strip, trimmed_parts
from quire.operators.prepare import distinct_rows

SUBJECT_VOCABS = ("subject", "geographic")
AGENT_VOCABS = ("person", "corporate_body")

# Value forms a resolver accepts: term ID digits, URIs, 'vocab:name' and
# bare names. Update sheets accept only IDs and bare names.
ALL_FORMS = ("id", "uri", "prefix", "name")
ID_AND_NAME = ("id", "name")


def term_lookup(terms: DataFrame, vocabs: Sequence[str]) -> DataFrame:
    """Lookup rows ``(lk_kind, lk_vocab, lk_key, term_id, n_tied, label)``.

    ``lk_kind`` is ``id``, ``uri`` or ``name``; ``lk_vocab`` is the vocabulary
    of a prefixed name, ``*`` for a name in any of ``vocabs`` and ``''``
    otherwise. ``label`` is ``vocab:name`` of the chosen (lowest) term. Every
    term yields its four keys in one projection and a single aggregation
    ranks them, so the lookup costs one shuffle of the small terms table.
    """
    t = terms.filter(F.col("vocab").isin(list(vocabs)))
    norm = normalize_name("name")
    keys = F.array(
        F.struct(F.lit("id").alias("k"), F.lit("").alias("v"), F.col("term_id").cast("string").alias("key")),
        F.struct(F.lit("uri").alias("k"), F.lit("").alias("v"), F.col("uri").alias("key")),
        F.struct(F.lit("name").alias("k"), F.col("vocab").alias("v"), norm.alias("key")),
        F.struct(F.lit("name").alias("k"), F.lit("*").alias("v"), norm.alias("key")))
    exploded = t.select("term_id", F.concat_ws(":", "vocab", "name").alias("label"),
                        F.explode(keys).alias("x")).filter(F.col("x.key").isNotNull())
    return (exploded.groupBy(F.col("x.k").alias("lk_kind"), F.col("x.v").alias("lk_vocab"),
                             F.col("x.key").alias("lk_key"))
            .agg(F.min(F.struct("term_id", "label")).alias("best"), F.count("*").alias("n_tied"))
            .select("lk_kind", "lk_vocab", "lk_key", "best.term_id", "n_tied", "best.label"))


def value_key(value: str | Column, vocabs: Sequence[str], forms: Sequence[str] = ALL_FORMS) -> list[Column]:
    """The ``(lk_kind, lk_vocab, lk_key)`` of a value, as in ``term_lookup``.
    Forms missing from ``forms`` are read as bare names."""
    v = col(value)
    is_uri = v.rlike(r"^https?://") if "uri" in forms else F.lit(False)
    prefix = F.substring_index(v, ":", 1)
    has_prefix = (v.contains(":") & prefix.isin(list(vocabs))) if "prefix" in forms else F.lit(False)
    rest = F.regexp_extract(v, r"^[^:]*:(.*)$", 1)
    kind = (F.when(all_digits(v), F.lit("id")).when(is_uri, F.lit("uri")).otherwise(F.lit("name")))
    vocab = F.when(kind != "name", F.lit("")).when(has_prefix, prefix).otherwise(F.lit("*"))
    key = (F.when(kind == "id", v.try_cast("long").cast("string"))
           .when(kind == "uri", v)
           .otherwise(normalize_name(F.when(has_prefix, rest).otherwise(v))))
    return [kind.alias("lk_kind"), vocab.alias("lk_vocab"), key.alias("lk_key")]


def resolve_values(values: DataFrame, value_col: str, terms: DataFrame,
                   vocabs: Sequence[str], lookup: DataFrame | None = None,
                   forms: Sequence[str] = ALL_FORMS) -> DataFrame:
    """Left-join each value to its term: adds ``term_id`` (NULL when
    unresolved), ``ambiguous`` and ``label`` (``vocab:name``)."""
    lk = (lookup if lookup is not None else term_lookup(terms, vocabs))
    keyed = values.select("*", *value_key(value_col, vocabs, forms))
    joined = keyed.join(lk, ["lk_kind", "lk_vocab", "lk_key"], "left")
    return (joined.withColumn("ambiguous", F.coalesce(F.col("n_tied") >= 2, F.lit(False)))
            .drop("lk_kind", "lk_vocab", "lk_key", "n_tied"))


def resolve_terms(values: DataFrame, value_col: str, terms: DataFrame,
                  vocabs: Sequence[str] = SUBJECT_VOCABS) -> DataFrame:
    """One row per distinct value: ``value, term_id, ambiguous``."""
    distinct = values.select(F.col(value_col).alias("value")).filter(F.col("value").isNotNull()).distinct()
    return resolve_values(distinct, "value", terms, vocabs).select("value", "term_id", "ambiguous")


def reference_parts(rows: DataFrame, column: str, key: Sequence[str] = ("sheet", "row_no"),
                    clean: bool = False) -> DataFrame:
    """Explode a multi-valued reference cell into ``(key.., pos, value)``;
    rows without parts keep one row with NULL ``pos`` and ``value``."""
    cell = clean_cell(column) if clean else F.col(column)
    return rows.select(*key, F.posexplode_outer(trimmed_parts(cell)).alias("pos", "value"))


def decode_references(rows: DataFrame, column: str, terms: DataFrame,
                      vocabs: Sequence[str] = SUBJECT_VOCABS, cardinality: int = -1,
                      key: Sequence[str] = ("sheet", "row_no"), clean: bool = False,
                      forms: Sequence[str] = ALL_FORMS) -> DataFrame:
    """Resolve a reference cell per row.

    Returns ``key.., ids (array<bigint>), labels (array<string>),
    n_unresolved, n_resolved_distinct, was_capped``: resolved IDs in part
    order, de-duplicated, then cut to ``cardinality`` (-1 means unlimited).
    ``rows`` should be distinct on ``key``; the regrouping then reuses the
    partitioning of that de-duplication.
    """
    parts = reference_parts(rows, column, key, clean)
    resolved = resolve_values(parts, "value", terms, vocabs, forms=forms)
    grouped = resolved.groupBy(*key).agg(
        F.array_sort(F.collect_list(F.when(F.col("term_id").isNotNull(),
                                           F.struct("pos", "term_id", "label")))).alias("hits"),
        F.count(F.when(F.col("value").isNotNull() & F.col("term_id").isNull(), 1)).cast("int")
        .alias("n_unresolved"))
    distinct = F.array_distinct(F.transform("hits", lambda h: F.struct(h["term_id"].alias("term_id"),
                                                                     h["label"].alias("label"))))
    kept = distinct if cardinality < 0 else F.slice(distinct, 1, cardinality)
    return (grouped.withColumn("refs", kept)
            .withColumn("n_resolved_distinct", F.size(distinct))
            .select(*key, F.transform("refs", lambda r: r["term_id"]).alias("ids"),
                    F.transform("refs", lambda r: r["label"]).alias("labels"),
                    "n_unresolved", "n_resolved_distinct",
                    (F.size(distinct) > F.size("refs")).alias("was_capped")))


def encode_references(df: DataFrame, id_col: str, terms: DataFrame, key: str = "node_id",
                      vocabs: Sequence[str] | None = None) -> DataFrame:
    """Print an array of term IDs as ``vocab:name`` joined by '|', in order;
    IDs that name no term are dropped. Returns ``key, text``."""
    t = terms if vocabs is None else terms.filter(F.col("vocab").isin(list(vocabs)))
    labels = (t.select(F.col("term_id").alias("_tid"),
                                         F.concat_ws(":", "vocab", "name").alias("_label")))
    parts = df.select(key, F.posexplode_outer(id_col).alias("_pos", "_tid"))
    joined = parts.join(labels, "_tid", "left")
    return joined.groupBy(key).agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(
            F.when(F.col("_label").isNotNull(), F.struct("_pos", "_label")))),
            lambda s: s["_label"]), "|").alias("text"))


def match_normalized(terms: DataFrame) -> DataFrame:
    """Pairs of distinct terms of one vocabulary whose names normalise
    equally: ``vocab, left_id, right_id`` with ``left_id < right_id``.

    Terms are grouped by ``(vocab, normalised name)``; each group's members
    are paired within the group. Groups are bounded by the fixed vocabulary
    size, never by data volume.
    """
    keyed = terms.select("vocab", "term_id", normalize_name("name").alias("norm"))
    left = keyed.alias("l")
    right = keyed.alias("r")
    return (left.join(right, (F.col("l.vocab") == F.col("r.vocab")) & (F.col("l.norm") == F.col("r.norm"))
                      & (F.col("l.term_id") < F.col("r.term_id")))
            .select(F.col("l.vocab").alias("vocab"), F.col("l.term_id").alias("left_id"),
                    F.col("r.term_id").alias("right_id")))


def missing_terms(values: DataFrame, terms: DataFrame, vocabs: Sequence[str] = SUBJECT_VOCABS,
                  default_vocab: str = "subject", protected: Iterable[str] = ()) -> DataFrame:
    """Terms a create run would add for unknown names.

    ``values`` holds ``sheet, row_no, pos, value``. A candidate is a value
    that is not all digits, not a URI and does not resolve by name (a
    ``vocab:`` prefix naming one of V restricts the match to that
    vocabulary and names the vocabulary of the new term, else
    ``default_vocab``). Returns ``vocab, normalized, name, n_rows,
    first_use`` with ``name`` the first-seen text, ``n_rows`` the distinct
    rows using it and ``first_use`` the ``(sheet, row_no, pos)`` of its first
    use.
    Protected vocabularies get no new terms.
    """
    v = F.col("value")
    prefix = F.substring_index(v, ":", 1)
    has_prefix = v.contains(":") & prefix.isin(list(vocabs))
    text = F.when(has_prefix, F.regexp_extract(v, r"^[^:]*:(.*)$", 1)).otherwise(v)
    cands = values.filter(v.isNotNull() & ~all_digits(v) & ~v.rlike(r"^https?://"))
    unresolved = resolve_values(cands, "value", terms, vocabs).filter(F.col("term_id").isNull())
    named = (unresolved.select("sheet", "row_no", "pos",
                               F.when(has_prefix, prefix).otherwise(F.lit(default_vocab)).alias("vocab"),
                               normalize_name(text).alias("normalized"), strip(text).alias("name"))
             .filter(F.col("normalized") != ""))
    if protected:
        named = named.filter(~F.col("vocab").isin(list(protected)))
    return (named.groupBy("vocab", "normalized")
            .agg(F.min_by("name", F.struct("sheet", "row_no", "pos")).alias("name"),
                 F.count_distinct("sheet", "row_no").alias("n_rows"),
                 F.min(F.struct("sheet", "row_no", "pos")).alias("first_use")))


def missing_term_rows(missing: DataFrame) -> DataFrame:
    """The rows ``append_terms`` needs for terms ``missing_terms`` found:
    no parent, published, ordered by where each name was first used (pass
    ``order=("sheet", "row_no", "pos")``)."""
    return missing.select("vocab", "name", F.lit(None).cast("string").alias("parent_name"),
                          F.lit(None).cast("long").alias("weight"), F.lit(None).cast("string").alias("description"),
                          F.lit(True).alias("status"), "first_use.sheet", "first_use.row_no", "first_use.pos")


def create_terms(sheet: DataFrame, terms: DataFrame) -> DataFrame:
    """New terms from vocabulary sheets.

    Rows need a blank ``term_id``, a non-blank cleaned ``term_name`` and an
    existing vocabulary (lower-cased, stripped). A row is skipped when its
    normalised name already exists in the vocabulary or on an earlier
    ``(sheet, row_no)`` row. ``parent_name`` is the stripped parent cell when
    it names (normalised) a term created here or existing in the vocabulary,
    or the name of the existing term whose ID it gives; else NULL. Returns
    ``vocab, name, parent_name, weight, sheet, row_no``.
    """
    vocabs = terms.select("vocab").distinct()
    rows = (sheet.dropDuplicates(["sheet", "row_no"])
            .withColumn("vocab", F.lower(strip("vocab")))
            .withColumn("name", clean_cell("term_name"))
            .filter(F.coalesce(strip("term_id"), F.lit("")) == "")
            .filter(F.coalesce(F.col("name"), F.lit("")) != "")
            .join(vocabs, "vocab", "left_semi")
            .withColumn("norm", normalize_name("name")))
    existing = terms.select("vocab", normalize_name("name").alias("norm")).distinct()
    fresh = rows.join(existing, ["vocab", "norm"], "left_anti")
    first = (fresh.groupBy("vocab", "norm")
             .agg(F.min_by(F.struct("sheet", "row_no", "name", "parent", "weight", "description", "published"),
                           F.struct("sheet", "row_no")).alias("r"))
             .select("vocab", "norm", "r.*"))
    known_names = (first.select("vocab", F.col("norm").alias("pnorm"))
                   .unionByName(existing.select("vocab", F.col("norm").alias("pnorm"))).distinct()
                   .withColumn("_named", F.lit(True)))
    by_id = terms.select("vocab", F.col("term_id").alias("pid"), F.col("name").alias("p_id_name"))
    p = strip("parent")
    keyed = first.withColumns({"p": p, "pnorm": normalize_name(p),
                               "pid": F.when(all_digits(p), p.try_cast("long"))})
    out = (keyed.join(known_names, ["vocab", "pnorm"], "left")
           .join(by_id, ["vocab", "pid"], "left"))
    parent = F.coalesce(F.col("p_id_name"), F.when(F.col("_named") & (F.col("p") != ""), F.col("p")))
    desc = strip("description")
    return out.select("vocab", "name", parent.alias("parent_name"),
                      F.when(all_digits(strip("weight")), strip("weight").try_cast("long")).alias("weight"),
                      F.when(desc != "", desc).alias("description"),
                      (~F.coalesce(F.lower(strip("published")).isin("0", "false"), F.lit(False))).alias("status"),
                      "sheet", "row_no")


def append_terms(spark: SparkSession, created: DataFrame, terms: DataFrame,
                 order: Sequence[str] = ("sheet", "row_no")) -> DataFrame:
    """New vocabulary rows for the terms ``create_terms`` returns, ready to
    append to the terms table.

    IDs follow the highest existing term ID. A parent created in the same
    run is numbered before its children: each new term's level is the
    number of new terms above it (found with the hierarchy closure over the
    new terms' parent links), and IDs go by level, then ``order`` (unique
    per new term, its last column numeric).
    ``parent_id`` is the new or existing term the parent name names (the
    lowest ID among existing terms with that normalised name).
    """
    from quire.operators.graph import closure
    from quire.operators.ids import assign_ids_after

    new = created.withColumn("_key", F.concat_ws("\u0000", "vocab", normalize_name("name")))
    parent_key = F.concat_ws("\u0000", "vocab", normalize_name("parent_name"))
    edges = (new.filter(F.col("parent_name").isNotNull()).select(F.col("_key").alias("child"), parent_key.alias("parent"))
             .join(new.select(F.col("_key").alias("parent")), "parent", "left_semi"))
    levels = (closure(spark, edges).filter(F.col("child") != F.col("ancestor"))
              .groupBy(F.col("child").alias("_key")).agg(F.count("*").alias("_level")))
    leveled = new.join(levels, "_key", "left").withColumn("_level", F.coalesce("_level", F.lit(0)))
    numbered = assign_ids_after(leveled, terms, "term_id", ("_level", *order), "term_id")
    new_ids = numbered.select(F.col("_key").alias("_pkey"), F.col("term_id").alias("_new_pid"))
    old_ids = (terms.groupBy(F.concat_ws("\u0000", "vocab", normalize_name("name")).alias("_pkey"))
               .agg(F.min("term_id").alias("_old_pid")))
    linked = (numbered.withColumn("_pkey", F.when(F.col("parent_name").isNotNull(), parent_key))
              .join(new_ids, "_pkey", "left").join(old_ids, "_pkey", "left"))
    return linked.select("term_id", "vocab", "name", F.lit(None).cast("string").alias("uri"),
                         F.coalesce("_new_pid", "_old_pid").alias("parent_id"), "weight", "description", "status")


def update_terms(sheet: DataFrame, terms: DataFrame) -> DataFrame:
    """Apply vocabulary sheets addressed by term ID. The last row of a term
    wins; where it leaves a cell blank, the term keeps its old value.

    Returns ``term_id, name, weight, description`` for every updated term.
    """
    rows = (sheet.dropDuplicates(["sheet", "row_no"])
            .withColumn("tid", F.when(all_digits(strip("term_id")), strip("term_id").try_cast("long")))
            .filter(F.col("tid").isNotNull()))
    rows = rows.join(terms.select(F.col("term_id").alias("tid")), "tid", "left_semi")
    name, weight, desc = clean_cell("term_name"), strip("weight"), strip("description")
    patch = rows.groupBy("tid").agg(F.max_by(F.struct(
        F.when(name != "", name).alias("new_name"),
        F.when(all_digits(weight), weight.try_cast("long")).alias("new_weight"),
        F.when(desc != "", desc).alias("new_description")), F.struct("sheet", "row_no")).alias("p")).select("tid", "p.*")
    return (patch.join(terms, patch.tid == terms.term_id)
            .select("term_id", F.coalesce("new_name", "name").alias("name"),
                    F.coalesce("new_weight", "weight").alias("weight"),
                    F.coalesce("new_description", "description").alias("description")))


def duplicate_terms(terms: DataFrame) -> DataFrame:
    """Terms to remove (``term_id``), each with the one to keep (``kept_id``): of the terms of a
    vocabulary whose names match, the lowest ID stays. Names without letters or digits match nothing."""
    named = terms.select("vocab", "term_id", normalize_name("name").alias("norm")).where("norm <> ''")
    kept = named.groupBy("vocab", "norm").agg(F.min("term_id").alias("kept_id"), F.count("*").alias("n")).where("n > 1")
    return named.join(kept, ["vocab", "norm"]).where("term_id <> kept_id").select("term_id", "kept_id")


def replace_terms(nodes: DataFrame, mapping: DataFrame) -> DataFrame:
    """The records whose subjects or agents hold a ``term_id`` of ``mapping``, with its
    ``kept_id`` in place of it and without the repeats that this or earlier work left."""
    agent = F.transform("field_linked_agent", lambda a, i: F.struct(
        F.lit(1).alias("list"), i.alias("pos"), a["target_id"].try_cast("long").alias("id"), a.alias("agent")))
    subject = F.transform("field_subject", lambda s, i: F.struct(
        F.lit(0).alias("list"), i.alias("pos"), s.alias("id"), F.lit(None).cast(nodes.schema["field_linked_agent"].dataType.elementType).alias("agent")))
    none = F.array().cast(nodes.select(agent.alias("a")).schema["a"].dataType)
    uses = nodes.select("node_id", F.inline(F.concat(F.coalesce(subject, none), F.coalesce(agent, none))))
    found = uses.join(mapping, uses["id"] == mapping["term_id"], "left")
    agents = F.struct(F.col("agent.rel_type").alias("rel_type"), F.coalesce(F.col("kept_id").cast("string"), "agent.target_id")
                      .alias("target_id"), F.col("agent.target_type").alias("target_type"))

    def in_order(which: int, value: Column) -> Column:
        return F.array_distinct(F.transform(F.array_sort(F.collect_list(
            F.when(F.col("list") == which, F.struct("pos", value.alias("value"))))), lambda x: x["value"]))

    lists = (found.groupBy("node_id").agg(F.count("kept_id").alias("_hits"), in_order(0, F.coalesce("kept_id", "id")).alias("_subjects"),
                                          in_order(1, agents).alias("_agents")).where("_hits > 0"))
    new = {"field_subject": F.col("_subjects"), "field_linked_agent": F.col("_agents")}
    return nodes.join(lists, "node_id").select(*[new.get(c, F.col(c)).alias(c) for c in nodes.columns])


def merged_terms(terms: DataFrame, mapping: DataFrame) -> DataFrame:
    """The kept terms that lose a removed parent: they move to the kept one, or to
    the top where that is the term itself."""
    kept = terms.join(mapping.select("term_id"), "term_id", "left_anti")
    moved = kept.join(mapping.withColumnsRenamed({"term_id": "parent_id", "kept_id": "_parent"}), "parent_id")
    return moved.withColumn("parent_id", F.nullif("_parent", "term_id")).select(terms.columns)


def move_terms(sheet: DataFrame, terms: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Give terms another parent or status, from rows that name them by ID or name.

    Names match as in ``term_lookup``, within the row's vocabulary as it was before. Of
    several rows for a term, the last usable ``parent`` and ``published`` cells count. Returns
    the updated terms, changed or not, and issues for rows that name no term and parents that name nothing."""
    by_id = terms.select("vocab", F.lit("id").alias("kind"), F.col("term_id").cast("string").alias("name"), "term_id")
    by_name = terms.groupBy("vocab", F.lit("name").alias("kind"), normalize_name("name").alias("name")).agg(
        F.min("term_id").alias("term_id"))
    lookup = by_id.unionByName(by_name)
    rows = (distinct_rows(sheet.select("sheet", "row_no", "vocab", "term_id", "term_name", "parent", "published"))
            .withColumns({"vocab": F.lower(strip("vocab")), "own": blank_to_null("term_id"), "above": blank_to_null("parent")})
            .join(terms.select("vocab").distinct(), "vocab", "left_semi"))

    def keyed(cell: Column, prefix: str) -> dict[str, Column]:
        number = all_digits(cell)
        return {f"{prefix}_kind": F.when(number, "id").otherwise("name"),
                f"{prefix}_name": F.when(number, cell.try_cast("long").cast("string")).otherwise(normalize_name(cell))}

    def found(df: DataFrame, prefix: str) -> DataFrame:
        names = {"kind": f"{prefix}_kind", "name": f"{prefix}_name", "term_id": f"{prefix}_id"}
        return df.join(lookup.withColumnsRenamed(names), ["vocab", f"{prefix}_kind", f"{prefix}_name"], "left")

    named = rows.withColumns(keyed(F.col("own"), "own") | keyed(F.col("above"), "above"))
    by_term_name = F.col("own").isNull() & (strip("term_name") != "")
    named = named.withColumn("own_name", F.when(by_term_name, normalize_name("term_name")).otherwise(F.col("own_name")))
    named = found(found(named, "own"), "above")
    status = F.lower(strip("published"))
    status = F.when(status.isin("1", "true"), True).when(status.isin("0", "false"), False)
    at = F.struct("sheet", "row_no")
    patch = named.where("own_id IS NOT NULL").groupBy(F.col("own_id").alias("term_id")).agg(
        F.max_by("above_id", F.when(F.col("above_id").isNotNull(), at)).alias("_parent"),
        F.max_by(status, F.when(status.isNotNull(), at)).alias("_status"))
    new = {"parent_id": F.coalesce("_parent", "parent_id"), "status": F.coalesce("_status", "status")}
    updated = terms.join(patch, "term_id").select(*[new.get(c, F.col(c)).alias(c) for c in terms.columns])
    lost = F.array(F.when(F.col("own_id").isNull(), F.struct(F.lit("term_id").alias("field"), F.coalesce(
        "own", strip("term_name")).alias("value"), F.lit("unknown_term").alias("rule"))),
        F.when(F.col("above").isNotNull() & F.col("above_id").isNull(), F.struct(
            F.lit("parent").alias("field"), F.col("above").alias("value"), F.lit("unknown_parent").alias("rule"))))
    issues = named.select("sheet", "row_no", "term_id", F.explode(F.array_compact(lost)).alias("x")).select(
        F.col("sheet").alias("source"), F.col("row_no").alias("row"), F.col("term_id").alias("key"), "x.field",
        F.lit(None).cast("int").alias("position"), "x.value", "x.rule", F.lit("warning").alias("severity"))
    return updated, issues
