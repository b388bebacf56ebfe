from tillwork.cli import discover_jobs, main
from tillwork.llm import jobs

main(jobs=discover_jobs(jobs), prog="tillwork.llm")
