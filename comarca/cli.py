"""Command-line interface to list, describe and run jobs, query the model and restore outputs."""

import argparse
import inspect
import re
from collections.abc import Sequence
from fractions import Fraction
from pathlib import Path

from comarca.catalog import Job, all_jobs
from comarca.conventions import AgeBands
from comarca.plans.analysis.scenarios import Scenario
from comarca.plans.releases.audit import Thresholds, resolve_thresholds
from comarca.plans.releases.folder import ReleaseFolder
from comarca.session import build_session
from comarca.sources.publication import repair_outputs
from comarca.sources.sinks import sink_table

# Job-specific CLI flags, keyed by the job parameter they set.
_JOB_FLAGS = {
    "resume": "--resume",
    "landing_dir": "--landing",
    "age_bands": "--age-bands",
    "capacity_limit": "--capacity-limit",
    "scenarios": "--scenario",
    "limits": "--limits",
    "typos": "--typos",
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    jobs = all_jobs()
    parser = _build_parser(list(jobs))
    args = parser.parse_args(argv)
    match args.command:
        case "list":
            for name, job in jobs.items():
                print(f"{name:28} {inspect.getdoc(job).splitlines()[0]}")
        case "describe":
            print(inspect.getdoc(jobs[args.job]))
        case "sql":
            statements = {
                path.stem: path.read_text(encoding="utf-8") for path in args.files
            }
            _run_job(jobs["sql_over_model"], args, statements=statements)
        case "restore":
            spark = build_session(args.master, dict(args.conf))
            ReleaseFolder(spark, args.out).make_live(args.attempt)
        case "repair":
            for name in repair_outputs(
                build_session(args.master, dict(args.conf)), args.out
            ):
                print(f"Put back {name}")
        case "run":
            flag_values = {name: getattr(args, name) for name in _JOB_FLAGS}
            options = {
                name: value for name, value in flag_values.items() if value is not None
            }
            for name in (
                options.keys() - inspect.signature(jobs[args.job]).parameters.keys()
            ):
                parser.error(f"{args.job} does not take {_JOB_FLAGS[name]}")
            _run_job(jobs[args.job], args, **options)


def _run_job(job: Job, args: argparse.Namespace, **options: object) -> None:
    """Run a job, write its result if an output directory is given, and show the first rows."""
    if "out_dir" in inspect.signature(job).parameters:
        options["out_dir"] = args.out
    result_df = job(build_session(args.master, dict(args.conf)), args.data, **options)
    if args.out:
        result_df = sink_table(result_df, f"{args.out}/results/{job.__name__}")
    result_df.show(args.rows, truncate=60)


def _build_parser(job_names: Sequence[str]) -> argparse.ArgumentParser:
    job_args = argparse.ArgumentParser(add_help=False)
    job_args.add_argument("job", choices=job_names, metavar="JOB")

    session = argparse.ArgumentParser(add_help=False)
    session.add_argument("--master", help="Spark master, such as local[8]")
    session.add_argument(
        "--conf",
        action="append",
        default=[],
        type=_setting,
        help="Spark setting, as KEY=VALUE",
    )

    common = argparse.ArgumentParser(add_help=False, parents=[session])
    common.add_argument(
        "--data", required=True, help="folder with the input tables or files"
    )
    common.add_argument(
        "--out", help="folder for the outputs and, under results/, the result"
    )
    common.add_argument(
        "--rows", type=int, default=20, help="rows of the result to show"
    )

    parser = argparse.ArgumentParser(prog="comarca", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="list the jobs")
    commands.add_parser("describe", parents=[job_args], help="explain a job")
    run = commands.add_parser("run", parents=[job_args, common], help="run a job")
    run.add_argument(
        "--resume",
        action="store_const",
        const=True,
        help="keep what a stopped run has finished",
    )
    run.add_argument(
        "--age-bands", type=_age_bands, help="the stages' ages, as 3-5,6-12,13-18"
    )
    run.add_argument(
        "--capacity-limit", type=int, help="a centre is large above this capacity"
    )
    run.add_argument(
        "--scenario",
        action="append",
        dest="scenarios",
        type=_scenario,
        help="name, age bands and capacity limit, as early:0-5,6-11,12-17:50",
    )
    run.add_argument(
        "--landing", dest="landing_dir", help="folder where a stream's input arrives"
    )
    run.add_argument(
        "--limits", type=_limits, help="a release's limits, as lost_people=0.02,..."
    )
    run.add_argument(
        "--typos", type=int, help="edits by which the names of one centre may differ"
    )
    restore = commands.add_parser(
        "restore", parents=[session], help="make a release live again"
    )
    restore.add_argument("attempt", type=int, help="the number of its attempt")
    restore.add_argument("--out", required=True, help="folder of the releases")
    repair = commands.add_parser(
        "repair", parents=[session], help="undo half-done replacements"
    )
    repair.add_argument(
        "--out", required=True, help="output folder of a job that was killed"
    )
    sql = commands.add_parser(
        "sql", parents=[common], help="run SQL files over the model"
    )
    sql.add_argument(
        "files", nargs="+", type=Path, help="one query each, named after its file"
    )
    return parser


def _setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected KEY=VALUE, got {text!r}")
    return key, value


def _age_bands(text: str) -> AgeBands:
    if not re.fullmatch(r"\d+-\d+,\d+-\d+,\d+-\d+", text):
        raise argparse.ArgumentTypeError(
            f"expected three bands like 3-5,6-12,13-18, got {text!r}"
        )
    return [tuple(map(int, band.split("-"))) for band in text.split(",")]


def _limits(text: str) -> Thresholds:
    try:
        overrides = map(_setting, text.split(","))
        return resolve_thresholds(
            {rule: Fraction(threshold) for rule, threshold in overrides}
        )
    except ValueError as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _scenario(text: str) -> Scenario:
    if not (parts := re.fullmatch(r"(.+):(.+):(\d+)", text)):
        raise argparse.ArgumentTypeError(f"expected NAME:BANDS:LIMIT, got {text!r}")
    return Scenario(parts[1], _age_bands(parts[2]), int(parts[3]))
