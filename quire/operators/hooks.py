"""User code run over entities: per-entity scripts and after-change hooks.

User functions run inside ``mapInPandas`` on the executors, batch by batch;
a failing call is recorded with its error and exit code and never stops the
other entities.
"""

from __future__ import annotations

import subprocess
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A script takes (entity_id, payload JSON) and returns (output, exit code).
Script = Callable[[int, str], tuple[str, int]]


def command_script(argv: Sequence[str], timeout: float = 60.0) -> Script:
    """A script that runs an executable with the entity ID as its last
    argument and the payload on standard input."""
    def run(entity_id: int, payload: str) -> tuple[str, int]:
        done = subprocess.run([*argv, str(entity_id)], input=payload, capture_output=True, text=True,
                              timeout=timeout, check=False)
        return done.stdout.strip(), done.returncode
    return run


def map_entities(df: DataFrame, id_col: str, scripts: Mapping[str, Script],
                 payload: F.Column | None = None) -> DataFrame:
    """Run every script on every entity: ``(entity_id, script, output,
    exit_code)``. An exception becomes exit code 1 with its message."""
    names = list(scripts)
    pay = payload if payload is not None else F.to_json(F.struct(*[F.col(c) for c in df.columns]))
    src = df.select(F.col(id_col).cast("long").alias("entity_id"), pay.alias("payload"))

    def run(batches):
        import pandas as pd
        for pdf in batches:
            out = {"entity_id": [], "script": [], "output": [], "exit_code": []}
            for entity_id, body in zip(pdf["entity_id"], pdf["payload"]):
                for name in names:
                    try:
                        text, code = scripts[name](int(entity_id), body)
                    except Exception as exc:
                        text, code = f"{type(exc).__name__}: {exc}", 1
                    out["entity_id"].append(int(entity_id))
                    out["script"].append(name)
                    out["output"].append(text)
                    out["exit_code"].append(int(code))
            yield pd.DataFrame(out)
    return src.mapInPandas(run, "entity_id long, script string, output string, exit_code int")


# A hook takes (entity_id, status, entity JSON) and returns a result text.
Hook = Callable[[int, str, str], str]


def after_change(changes: DataFrame, id_col: str, status_col: str, hook: Hook,
                 entity: F.Column | None = None) -> DataFrame:
    """Give a hook the status and JSON of each changed entity:
    ``(entity_id, status, result, ok)``."""
    body = entity if entity is not None else F.to_json(F.struct(*[F.col(c) for c in changes.columns]))
    src = changes.select(F.col(id_col).cast("long").alias("entity_id"),
                         F.col(status_col).cast("string").alias("status"), body.alias("entity"))

    def run(batches):
        import pandas as pd
        for pdf in batches:
            results, oks = [], []
            for entity_id, status, text in zip(pdf["entity_id"], pdf["status"], pdf["entity"]):
                try:
                    results.append(str(hook(int(entity_id), status, text)))
                    oks.append(True)
                except Exception as exc:
                    results.append(f"{type(exc).__name__}: {exc}")
                    oks.append(False)
            yield pd.DataFrame({"entity_id": pdf["entity_id"], "status": pdf["status"],
                                "result": results, "ok": oks})
    return src.mapInPandas(run, "entity_id long, status string, result string, ok boolean")
