"""The batch jobs. Each takes a session and ``data``, the folder with the input tables, and returns a DataFrame.

Jobs that store something also take ``out``, the folder for their tables and reports. Jobs that use saved
models take ``models``, the model folder, which is ``data`` unless given.
"""
