from gaugebook.cli import main
from gaugebook.jobs import discover_jobs
from gaugebook.llm import jobs

if __name__ == "__main__":
    main(
        jobs=discover_jobs(jobs),
        program="gaugebook.llm",
        description="Spark jobs that prepare training data.",
    )
