"""Run one corpus job and write its result: ``python -m strikemood.llm JOB DATA_DIR RESULT``."""

import argparse

from strikemood.llm import queries
from strikemood.session import build_session


def main() -> None:
    jobs = {job.__name__: job for job in queries.JOBS}
    parser = argparse.ArgumentParser(
        prog="strikemood.llm",
        description="Prepare a text corpus for training, on Spark.",
    )
    parser.add_argument("job", choices=jobs)
    parser.add_argument("data_dir", help="the folder of input tables")
    parser.add_argument("result", help="a new folder for the result, as Parquet")
    args = parser.parse_args()
    jobs[args.job](
        build_session(f"strikemood {args.job}"), args.data_dir
    ).write.parquet(args.result)


if __name__ == "__main__":
    main()
