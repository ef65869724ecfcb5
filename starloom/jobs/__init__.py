"""Entry points. Each job takes a session and the folder of the input tables and returns a DataFrame.

Jobs that keep tables also take ``output_dir``, the warehouse folder. Without it they work in a new scratch
folder, which suits a trial run. A run date or cutoff that isn't given is the current day in UTC.
``python -m starloom`` offers every job on the command line.
"""
