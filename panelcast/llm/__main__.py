"""Write the result of one corpus query as Parquet: python -m panelcast.llm QUERY TABLES OUTPUT"""

import argparse

from panelcast.llm.queries import QUERIES
from panelcast.session import build_session


def main() -> None:
    """Run the query specified on the command line."""
    queries_by_name = {query.__name__: query for query in QUERIES}
    parser = argparse.ArgumentParser("panelcast.llm", description=__doc__)
    parser.add_argument("query", choices=queries_by_name)
    parser.add_argument("tables", help="the folder of input tables")
    parser.add_argument("output", help="a new folder for the result")
    args = parser.parse_args()
    queries_by_name[args.query](build_session(), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
