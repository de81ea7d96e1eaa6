"""Run a corpus job on the tables of a source folder, and write its result as Parquet."""

from argparse import ArgumentParser
from collections.abc import Sequence

from tierlake.llm import jobs
from tierlake.session import build_session

JOBS = (
    jobs.toxicity_scores,
    jobs.near_duplicate_groups,
    jobs.texts_without_boilerplate,
    jobs.source_mix,
    jobs.license_report,
    jobs.language_model_scores,
    jobs.personal_data_report,
    jobs.resolved_revisits,
    jobs.similar_documents,
    jobs.contamination_report,
)


def main(argv: Sequence[str] | None = None) -> None:
    jobs_by_name = {job.__name__: job for job in JOBS}
    parser = ArgumentParser(prog="python -m tierlake.llm", description=__doc__)
    parser.add_argument("job", choices=jobs_by_name, metavar="job", help="%(choices)s")
    parser.add_argument("source_dir", help="the folder of the input tables")
    parser.add_argument("target_dir", help="a new folder for the result")
    args = parser.parse_args(argv)
    spark = build_session(f"tierlake_{args.job}")
    jobs_by_name[args.job](spark, args.source_dir).write.parquet(args.target_dir)


if __name__ == "__main__":
    main()
