"""Run a full close into an output folder, with checkpoints for resuming after an interruption."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable, Iterable
from functools import partial
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from settlebook.operators import amounts, controls, customers, fees
from settlebook.plans.close import DEFAULT_OPTIONS, Close, CloseOptions
from settlebook.plans.reports import REPORTS
from settlebook.session import run_concurrently
from settlebook.sources import import_files
from settlebook.sources.csv_files import write_csv_files
from settlebook.sources.folders import Folder
from settlebook.sources.inputs import InputError, Inputs
from settlebook.sources.tables import PartitionedTable, save, table_by_period
from settlebook.terms import BATCH, FEE_JOURNAL, PAYMENT_JOURNAL

log = logging.getLogger(__name__)

CLOSE_INPUTS = (
    "statement_lines",
    "erp_orders",
    "erp_payments",
    "customer_ids",
    "products",
    "tax_agencies",
    "fee_accounts",
    "brand_accounts",
    "ledger_accounts",
    "market_regions",
)

TableBuilder = Callable[[Close], DataFrame]

# Small tables, keyed by relative output path. A run overwrites only the rows of its own batches.
_BATCH_TABLES: dict[str, TableBuilder] = {
    "summary": lambda c: c.keep("summary").summary,
    "audits/table_counts": lambda c: c.batch_counts,
    "audits/sum_checks": lambda c: controls.unpivot_checks_by_journal(c.checks),
    "audits/unmatched_exposure": lambda c: customers.summarize_unmatched_exposure(
        c.unmatched_principals
    ),
    "audits/missing_skus": lambda c: fees.find_missing_skus(c.item_fees),
    "audits/unmapped_fees": lambda c: fees.find_unmapped_fees(
        c.fee_summary, c.inputs["fee_accounts"]
    ),
    "audits/unreadable_amounts": lambda c: amounts.get_rejected_fields(
        c.lines, [*BATCH, "row_seq"]
    ),
}

# These audit the ERP data shared by all batches, so each run fully overwrites them.
_RUN_TABLES: dict[str, TableBuilder] = {
    "audits/erp_counts": lambda c: c.erp_counts,
    "audits/tax_like_names": lambda c: customers.find_tax_like_names(c.order_customers),
    "audits/unreadable_erp_amounts": lambda c: amounts.list_rejected_amounts(
        erp_orders=c.erp_lines, erp_payments=c.bookings
    ),
}


class ProgressTracker:
    """Track the completed steps of a run using marker files.

    A marker is written after its step completes and includes the run id, so output from an
    interrupted step or from a different run is never reused.
    """

    def __init__(self, folder: Folder, settings: str, resume: bool):
        self._folder = folder
        run = folder.read_note("run.json") if resume else None
        if run is None:
            run = {"id": uuid.uuid4().hex, "settings": settings}
            folder.write_note("run.json", run)
        elif run["settings"] != settings:
            raise ValueError(
                f"cannot resume: the stopped close had the settings {run['settings']}"
            )
        self._run_id = run["id"]

    def once(self, step: str, action: Callable[[], Any]) -> Any:
        """Run a step unless this run already completed it, and return its JSON-compatible result."""
        marker = self._folder.read_note(f"{step}.json")
        if marker is None or marker["run"] != self._run_id:
            marker = {"run": self._run_id, "result": action()}
            self._folder.write_note(f"{step}.json", marker)
            log.info("finished %s", step)
        return marker["result"]


class CloseRun:
    """A close whose stages and outputs are persisted in one folder.

    Outputs are partitioned by batch, and a run overwrites only the batches that it closes.
    Concurrent runs must not share a folder.
    """

    def __init__(
        self,
        inputs: Inputs,
        output_dir: str,
        options: CloseOptions = DEFAULT_OPTIONS,
        resume: bool = False,
    ):
        self.folder = Folder(inputs.spark, output_dir)
        self.close = Close(inputs, options, store=self._stage)
        self._enriched = PartitionedTable(self.folder / "enriched_statement")
        self._progress = ProgressTracker(
            self.folder / "_progress", repr((options, inputs.rules)), resume
        )
        self._scope: set[str] = set()

    def _stage(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        if name == "enriched":
            return self._enriched_stage(build)
        stage_dir = self.folder / "_stages" / name
        schema = self._progress.once(
            f"stages/{name}", lambda: save(build(), stage_dir).schema.jsonValue()
        )
        return stage_dir.spark.read.schema(StructType.fromJson(schema)).parquet(
            stage_dir.path
        )

    def _enriched_stage(self, build: Callable[[], DataFrame]) -> DataFrame:
        """Write the largest stage once, partitioned by batch, as both checkpoint and output."""

        def write() -> None:
            self._enriched.write(build(), self._scope)

        self._progress.once("stages/enriched", write)
        return self._enriched.read(self._scope)

    def _check_inputs(self) -> None:
        """Validate the inputs of a new run, or check that they are unchanged when resuming.

        A resumed run may omit input tables if the steps that read them have already completed.
        """
        inputs = self.close.inputs
        run_once = self._progress.once
        validate = partial(
            run_once, "validation", lambda: inputs.validate(*CLOSE_INPUTS)
        )
        _, fingerprints = run_concurrently(
            inputs.spark, [validate, lambda: inputs.marks(*CLOSE_INPUTS)]
        )
        saved_fingerprints = run_once("inputs", lambda: fingerprints)
        if changed := [
            name
            for name, fingerprint in fingerprints.items()
            if saved_fingerprints.get(name) != fingerprint
        ]:
            raise InputError(
                f"cannot resume: these inputs have changed: {', '.join(changed)}"
            )

    def compute(self) -> CloseRun:
        """Compute and checkpoint every stage up to and including the journal checks."""
        close = self.close
        options = self.close.options
        spark = self.folder.spark
        self._check_inputs()
        sku_steps = [close.keep_sku_map] if options.clean_skus else []
        run_concurrently(
            spark, [partial(close.keep, "payouts", "order_customers"), *sku_steps]
        )
        self._scope = self._enriched.partitions_of(close.payouts)
        close.keep("enriched")

        def materialize_returns() -> None:
            close.keep("return_lines").keep("return_candidates")

        def materialize_orders() -> None:
            if options.match_loose_refunds:
                close.keep("first_match")
            close.keep("reconciliation")
            run_concurrently(
                spark, [materialize_returns, lambda: close.keep("payment_journal")]
            )

        def materialize_fees() -> None:
            close.keep("fee_summary", "item_fees", "clawbacks").keep("fee_journal")

        run_concurrently(
            spark,
            [
                materialize_orders,
                materialize_fees,
                lambda: close.keep("unmatched_principals"),
            ],
        )
        close.keep("draft_checks")
        if options.correct:
            close.keep("journals").keep("checks")
        return self

    def _outputs(self) -> dict[str, Callable[[], None]]:
        """Return the writer function for each output, keyed by relative output path."""
        close = self.close
        folder = self.folder
        partitions = self._scope

        def write_journal(name: str) -> None:
            import_files.write_journal(
                close.stamped_journals, name, folder / "journals", partitions
            )

        def write_worklist() -> None:
            output = import_files.worklist_file(close.return_worklist)
            write_csv_files(folder / "returns/worklist", [output], partitions)

        def write_upload() -> None:
            output = import_files.upload_file(close.keep("return_upload").return_upload)
            write_csv_files(folder / "returns/upload", [output], partitions)

        def write_batch_table(path: str, build: TableBuilder) -> None:
            table_by_period(folder / path).replace(
                close.payouts.select(*BATCH), build(close)
            )

        def write_run_table(path: str, build: TableBuilder) -> None:
            save(build(close), folder / path)

        return {
            f"journals/{PAYMENT_JOURNAL}": partial(write_journal, PAYMENT_JOURNAL),
            f"journals/{FEE_JOURNAL}": partial(write_journal, FEE_JOURNAL),
            "returns/worklist": write_worklist,
            "returns/upload": write_upload,
            **{
                f"reports/{report.name}": partial(
                    report.write, close, folder / "reports", partitions
                )
                for report in REPORTS
            },
            **{
                path: partial(write_batch_table, path, build)
                for path, build in _BATCH_TABLES.items()
            },
            **{
                path: partial(write_run_table, path, build)
                for path, build in _RUN_TABLES.items()
            },
        }

    def publish(self, paths: Iterable[str] | None = None) -> CloseRun:
        """Write all outputs, or only ``paths`` (e.g. ``journals/JE1``). Call ``compute`` first."""
        writers = self._outputs()
        selected_paths = writers if paths is None else paths
        steps = (
            partial(self._progress.once, path, writers[path]) for path in selected_paths
        )
        run_concurrently(self.folder.spark, steps)
        return self

    def exported_journals(self) -> DataFrame:
        """Read back the exported journal lines for this run's batches."""
        return import_files.read_journals(self.folder / "journals", self.close.payouts)


def run_close(
    inputs: Inputs,
    output_dir: str,
    options: CloseOptions = DEFAULT_OPTIONS,
    resume: bool = False,
) -> DataFrame:
    """Close the batches of a statement, write all outputs, and return one row per batch.

    If ``resume`` is set, skip the steps completed by the last run in this folder. Resuming fails
    if the options, the rules or an input table have changed since that run.
    """
    return (
        CloseRun(inputs, output_dir, options, resume).compute().publish().close.summary
    )
