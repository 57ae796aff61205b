"""Media operators: finding a record's media, reports, per-use pivots,
adding, updating and deleting media, and alt text.

A media row owns an array of nodes (``media_of``) and of use terms
(``media_use``); questions per node explode ``media_of`` and join.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quire.functions.text import all_digits, basename, split_parts, strip
from quire.operators.files import classify_media
from quire.operators.ids import assign_ids_after

ORIGINAL_FILE = "Original File"
USE_VOCAB = "media_use"
TASKS_PER_CORE = 4  # that write files


def use_term_id(terms: DataFrame, name: str, vocab: str = USE_VOCAB) -> Column:
    """Scalar subquery: the (lowest) term ID of a use name."""
    return (terms.filter((F.col("vocab") == vocab) & (F.col("name") == name))
            .agg(F.min("term_id")).scalar())


def use_term_ids(terms: DataFrame, names: Sequence[str], vocab: str = USE_VOCAB) -> DataFrame:
    """``(use_id, use_name)`` for the given use names (lowest ID per name)."""
    return (terms.filter((F.col("vocab") == vocab) & F.col("name").isin(list(names)))
            .groupBy(F.col("name").alias("use_name")).agg(F.min("term_id").alias("use_id")))


def media_of_nodes(media: DataFrame, use_ids: Column | None = None, nodes: DataFrame | None = None
                   ) -> DataFrame:
    """``(node_id, media_id)`` for media owned by each node, optionally only
    media whose uses contain ``use_ids`` (an array or scalar column) and only
    for ``nodes``."""
    m = media
    if use_ids is not None:
        m = m.filter(F.coalesce(F.arrays_overlap("media_use", use_ids), F.lit(False)))
    pairs = m.select(F.explode("media_of").alias("node_id"), "media_id").filter(F.col("node_id").isNotNull())
    if nodes is not None:
        pairs = pairs.join(nodes.select("node_id"), "node_id", "left_semi")
    return pairs.distinct()


def media_report(nodes: DataFrame, media: DataFrame, terms: DataFrame) -> DataFrame:
    """Per node: ID, title, bundle, the name of its first model term (NULL
    if dangling) and the sorted distinct names of its media's uses."""
    names = (terms.select(F.col("term_id").alias("_tid"), F.col("name").alias("_name")))
    uses = (media.select(F.explode("media_of").alias("node_id"), "media_use")
            .select("node_id", F.explode("media_use").alias("_tid")))
    use_names = (uses.join(names, "_tid").groupBy("node_id")
                 .agg(F.array_sort(F.collect_set("_name")).alias("uses")))
    base = nodes.select("node_id", "title", "bundle", F.try_element_at("field_model", F.lit(1)).alias("_tid"))
    return (base.join(names, "_tid", "left").join(use_names, "node_id", "left")
            .select("node_id", "title", "bundle", F.col("_name").alias("model"),
                    F.coalesce("uses", F.array().cast("array<string>")).alias("uses")))


def pivot_media_by_use(nodes: DataFrame, media: DataFrame, files: DataFrame, terms: DataFrame,
                       uses: Sequence[str], column_names: Sequence[str] | None = None) -> DataFrame:
    """One column per use: the file path of the node's lowest media ID with
    that use and a stored file; '' when none."""
    column_names = list(column_names or [u.lower().replace(" ", "_") for u in uses])
    wanted = (use_term_ids(terms, uses).withColumn(
        "col", F.try_element_at(F.create_map(*[F.lit(x) for pair in zip(uses, column_names) for x in pair]),
                            F.col("use_name"))))
    pairs = (media.filter(F.col("file_id").isNotNull())
             .select("media_id", "file_id", F.explode("media_use").alias("use_id"), "media_of")
             .join(wanted, "use_id")
             .select("media_id", "file_id", "col", F.explode("media_of").alias("node_id")))
    with_path = pairs.join(files.select("file_id", "path"), "file_id")
    pivoted = (with_path.groupBy("node_id").pivot("col", column_names)
               .agg(F.min_by("path", "media_id")))
    out = nodes.select("node_id").join(pivoted, "node_id", "left")
    return out.select("node_id", *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in column_names])


def collection_media_summary(nodes: DataFrame, media: DataFrame, files: DataFrame, terms: DataFrame,
                             collection_model: str = "Collection") -> DataFrame:
    """Per collection (nodes whose model is ``collection_model``): members,
    members with an original file, and total bytes of the distinct files of
    members' media (NULL size counts 0)."""
    model_id = (terms.filter((F.col("vocab") == "models") & (F.col("name") == collection_model))
                .agg(F.min("term_id")).scalar())
    collections = nodes.filter(F.array_contains("field_model", model_id)).select(
        F.col("node_id").alias("collection_id"))
    members = (nodes.select(F.col("node_id").alias("member_id"), F.explode("member_of").alias("collection_id"))
               .join(collections, "collection_id", "left_semi").distinct())
    original = use_term_id(terms, ORIGINAL_FILE)
    with_original = (media.filter(F.array_contains("media_use", original))
                     .select(F.explode("media_of").alias("member_id")).distinct())
    member_files = (media.filter(F.col("file_id").isNotNull())
                    .select(F.explode("media_of").alias("member_id"), "file_id"))
    sized = member_files.join(files.select("file_id", F.coalesce("size", F.lit(0)).alias("size")), "file_id")
    coll_files = (members.join(sized, "member_id").select("collection_id", "file_id", "size")
                  .dropDuplicates(["collection_id", "file_id"]))
    bytes_ = coll_files.groupBy("collection_id").agg(F.sum("size").alias("total_bytes"))
    counts = (members.join(with_original.withColumn("_orig", F.lit(1)), "member_id", "left")
              .groupBy("collection_id")
              .agg(F.count("*").alias("n_members"), F.count("_orig").alias("n_with_original")))
    return (collections.join(counts, "collection_id", "left").join(bytes_, "collection_id", "left")
            .select("collection_id", F.coalesce("n_members", F.lit(0)).cast("long").alias("n_members"),
                    F.coalesce("n_with_original", F.lit(0)).cast("long").alias("n_with_original"),
                    F.coalesce("total_bytes", F.lit(0)).cast("long").alias("total_bytes")))


def orphan_media(media: DataFrame, nodes: DataFrame) -> DataFrame:
    """Media none of whose owners is a published (status true) node."""
    live = nodes.filter(F.col("status")).select("node_id")
    owned = media.select("media_id", F.explode("media_of").alias("node_id")).join(live, "node_id", "left_semi")
    return media.select("media_id").join(owned.select("media_id"), "media_id", "left_anti")


def files_by_use(nodes: DataFrame, media: DataFrame, files: DataFrame, use_id: Column) -> DataFrame:
    """``(node_id, file_id, out_name, n_bytes, content)`` for each node's
    files of one use."""
    pairs = (media.filter(F.array_contains("media_use", use_id) & F.col("file_id").isNotNull())
             .select(F.explode("media_of").alias("node_id"), "file_id")
             .join(nodes.select("node_id"), "node_id", "left_semi").distinct())
    return pairs.join(files.select("file_id", basename("path").alias("out_name"),
                                   F.length("content").cast("long").alias("n_bytes"), "content"), "file_id")


def write_file_bytes(df: DataFrame, out_dir: str, name_col: str = "out_name",
                     content_col: str = "content") -> DataFrame:
    """Write each row's bytes to ``out_dir/<node_id>/<file_id>/<name>`` from
    the executors (any filesystem ``pyarrow.fs`` understands) and return
    ``(node_id, file_id, name, path, n_bytes)``. A folder per file keeps equal
    names apart, also within a node; a retried task writes the same bytes to
    the same path again.

    Small files take time by their number, not their size, so they are dealt to
    several tasks per core however few bytes they hold."""
    tasks = TASKS_PER_CORE * df.sparkSession.sparkContext.defaultParallelism
    schema = T.StructType([df.schema["node_id"], df.schema["file_id"],
                           T.StructField(name_col, T.StringType()), T.StructField("path", T.StringType()),
                           T.StructField("n_bytes", T.LongType())])

    def write(batches):
        from quire.session import python_filesystem
        filesystem, root = python_filesystem(out_dir)
        for pdf in batches:
            paths, sizes = [], []
            for node_id, file_id, name, data in zip(pdf["node_id"], pdf["file_id"], pdf[name_col], pdf[content_col]):
                folder = f"{root.rstrip('/')}/{node_id}/{file_id}"
                filesystem.create_dir(folder, recursive=True)
                path = f"{folder}/{name}"
                body = bytes(data) if data is not None else b""
                with filesystem.open_output_stream(path) as out:
                    out.write(body)
                paths.append(path)
                sizes.append(len(body))
            out = pdf[["node_id", "file_id", name_col]].copy()
            out["path"] = paths
            out["n_bytes"] = sizes
            yield out
    return (df.select("node_id", "file_id", name_col, content_col).repartition(tasks, "node_id", "file_id")
            .mapInPandas(write, schema))


def delete_media_by_use(media: DataFrame, use_ids: Column, nodes: DataFrame | None = None) -> DataFrame:
    """``(media_id, file_id)`` of media with one of the uses, owned by one of
    ``nodes`` (all nodes when omitted). The nodes themselves are kept."""
    m = media.filter(F.coalesce(F.arrays_overlap("media_use", use_ids), F.lit(False)))
    if nodes is not None:
        owned = m.select("media_id", F.explode("media_of").alias("node_id")).join(
            nodes.select("node_id"), "node_id", "left_semi")
        m = m.join(owned.select("media_id"), "media_id", "left_semi")
    return m.select("media_id", "file_id")


def delete_media(media: DataFrame, media_ids: DataFrame) -> DataFrame:
    """``(kind, entity_id)`` for deleting the media named in ``media_ids``
    (a ``media_id`` column) and their files. A file still used by a media
    that stays is kept."""
    doomed = media.join(media_ids.select("media_id").distinct(), "media_id", "left_semi")
    kept_files = media.join(doomed.select("media_id"), "media_id", "left_anti").select("file_id")
    files = (doomed.filter(F.col("file_id").isNotNull()).select("file_id").distinct()
             .join(kept_files, "file_id", "left_anti"))
    return (doomed.select(F.lit("media").alias("kind"), F.col("media_id").alias("entity_id"))
            .unionByName(files.select(F.lit("file").alias("kind"), F.col("file_id").alias("entity_id"))))


def media_from_file_columns(created: DataFrame, terms: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """One new media per non-blank file cell of newly created nodes.

    ``columns`` maps each file column to the name of its media use (the main
    ``file`` column to the original-file use, additional columns such as a
    transcript to theirs). The cells are unpivoted in one projection, so
    every row is read once. Returns ``node_id, file_column, file,
    media_bundle, use_tid``."""
    uses = (use_term_ids(terms, sorted(set(columns.values()))))
    cells = created.select("node_id", F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), strip(c).alias("file"), F.lit(u).alias("use_name"))
        for c, u in columns.items()])).alias("c")).select("node_id", "c.*")
    cells = cells.filter(F.coalesce(F.col("file"), F.lit("")) != "")
    return (cells.join(uses, "use_name", "left")
            .select("node_id", F.col("column").alias("file_column"), "file",
                    classify_media("file").alias("media_bundle"),
                    F.col("use_id").alias("use_tid")))


def catalogue_media(new: DataFrame, existing: DataFrame, order: Sequence[str]) -> DataFrame:
    """New media in the layout of the media table, numbered after the ``existing`` ones.

    ``new`` has ``node_id``, ``file``, ``media_bundle`` and ``uses``, and may have ``tracks``;
    ``order`` names its unique sort key, whose last column is a number."""
    numbered = assign_ids_after(new, existing, "media_id", order, "media_id")
    values = {"bundle": F.col("media_bundle"), "name": basename("file"), "status": F.lit(True),
              "media_of": F.array("node_id"), "media_use": F.array_compact("uses"), "media_id": F.col("media_id"),
              "tracks": F.col("tracks") if "tracks" in new.columns else F.lit(None)}
    return numbered.select(*[values.get(c.name, F.lit(None)).cast(c.dataType).alias(c.name) for c in existing.schema])


def _targets(sheet: DataFrame, target_col: str = "node_id") -> DataFrame:
    t = strip(target_col)
    return sheet.withColumn("target", F.when(all_digits(t), t.try_cast("long")))


def set_alt_text(sheet: DataFrame, media: DataFrame, mode: str = "replace") -> DataFrame:
    """New ``alt_text`` for every image media of the nodes named in alt-text
    rows (later ``(sheet, row_no)`` wins per node). ``mode`` is ``replace``,
    ``append`` (old + ' ' + new) or ``clear``. A media owned by two named
    nodes takes the node with the larger ID."""
    if mode not in ("replace", "append", "clear"):
        raise ValueError(f"unknown alt text mode {mode!r}")
    rows = (_targets(sheet.dropDuplicates(["sheet", "row_no"]))
            .filter(F.col("target").isNotNull() & (F.coalesce(strip("image_alt_text"), F.lit("")) != "")))
    per_node = rows.groupBy("target").agg(F.max_by(strip("image_alt_text"), F.struct("sheet", "row_no"))
                                          .alias("new_alt"))
    images = media.filter(F.col("bundle") == "image").select("media_id", "alt_text",
                                                             F.explode("media_of").alias("target"))
    hit = (images.join(per_node, "target")
           .groupBy("media_id").agg(F.max_by(F.struct("alt_text", "new_alt"), "target").alias("h"))
           .select("media_id", "h.alt_text", "h.new_alt"))
    new = {"replace": F.col("new_alt"),
           "append": F.when(F.col("alt_text").isNull(), F.col("new_alt"))
           .otherwise(F.concat_ws(" ", "alt_text", "new_alt")),
           "clear": F.lit(None).cast("string")}[mode]
    return hit.select("media_id", new.alias("alt_text"))


def update_media_uses(sheet: DataFrame, media: DataFrame, terms: DataFrame,
                      default_use: str = ORIGINAL_FILE) -> tuple[DataFrame, DataFrame]:
    """Change the uses of every media owned by the node a row names.

    The cell is split on '|'; stripped values that are use term IDs are kept
    in order, de-duplicated. A blank cell resets to the default use. The
    later ``(sheet, row_no)`` row wins; if it has no valid value it is
    reported and the media keep their uses. Returns ``(updated, rejected)``.
    """
    valid_ids = (terms.filter(F.col("vocab") == USE_VOCAB)
                                   .select(F.col("term_id").cast("string").alias("_v")))
    rows = (_targets(sheet.dropDuplicates(["sheet", "row_no"]))
            .filter(F.col("media_use_tid").isNotNull() & F.col("target").isNotNull()))
    parts = rows.select("sheet", "row_no", "target", "media_use_tid",
                        F.posexplode_outer(split_parts("media_use_tid")).alias("pos", "_v")) \
        .withColumn("_v", strip("_v"))
    checked = parts.join(valid_ids.withColumn("_ok", F.lit(True)), "_v", "left")
    per_row = checked.groupBy("sheet", "row_no", "target", "media_use_tid").agg(
        F.array_sort(F.collect_list(F.when(F.col("_ok"), F.struct("pos", F.col("_v").cast("long").alias("id")))))
        .alias("_hits"))
    default_id = use_term_id(terms, default_use)
    uses = F.when(strip("media_use_tid") == "", F.array(default_id)).otherwise(
        F.array_distinct(F.transform("_hits", lambda h: h["id"])))
    per_row = per_row.withColumn("media_use", uses)
    rejected = per_row.filter(F.size("media_use") == 0).select("sheet", "row_no", "target")
    per_node = per_row.groupBy("target").agg(F.max_by(F.struct("media_use", F.struct("sheet", "row_no").alias("o")),
                                                   F.struct("sheet", "row_no")).alias("p"))
    owned = media.select("media_id", F.explode("media_of").alias("target"))
    updated = (owned.join(per_node, "target")
               .groupBy("media_id").agg(F.max_by("p.media_use", "p.o").alias("media_use"))
               .filter(F.size("media_use") > 0))
    return updated, rejected


def add_media(sheet: DataFrame, nodes: DataFrame, terms: DataFrame, default_use: str = ORIGINAL_FILE
              ) -> tuple[DataFrame, DataFrame]:
    """One new media per distinct ``(node, stripped file)`` of media sheets,
    taken from its lowest ``(sheet, row_no)``: its uses (valid use term IDs
    of the row, else the default use) and its bundle. Returns
    ``(media, rejected)``, rejected rows naming unknown nodes."""
    rows = (_targets(sheet.dropDuplicates(["sheet", "row_no"]))
            .withColumn("file", strip("file")).filter(F.coalesce(F.col("file"), F.lit("")) != ""))
    known = rows.join(nodes.select(F.col("node_id").alias("target")), "target", "left_semi")
    rejected = rows.join(known.select("sheet", "row_no"), ["sheet", "row_no"], "left_anti").select(
        "sheet", "row_no", "node_id")
    first = (known.groupBy("target", "file")
             .agg(F.min_by("media_use_tid", F.struct("sheet", "row_no")).alias("media_use_tid")))
    valid = (terms.filter(F.col("vocab") == USE_VOCAB)
                               .select(F.col("term_id").cast("string").alias("_v")).withColumn("_ok", F.lit(True)))
    parts = (first.select("target", "file", F.posexplode_outer(split_parts("media_use_tid")).alias("pos", "_v"))
             .withColumn("_v", strip("_v")).join(valid, "_v", "left"))
    grouped = parts.groupBy("target", "file").agg(F.array_sort(F.collect_list(
        F.when(F.col("_ok") & all_digits("_v"), F.struct("pos", F.col("_v").cast("long").alias("id"))))).alias("_h"))
    default_id = use_term_id(terms, default_use)
    ids = F.array_distinct(F.transform("_h", lambda h: h["id"]))
    out = grouped.select(F.col("target").alias("node_id"), "file",
                         F.when(F.size(ids) > 0, ids).otherwise(F.array(default_id)).alias("use_tids"),
                         classify_media("file").alias("media_bundle"))
    return out, rejected
