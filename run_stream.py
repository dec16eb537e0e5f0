"""Starts a streaming application: ``spark-submit run_stream.py detect ...``."""

from heartflow.streaming.jobs import main

if __name__ == "__main__":
    main()
