"""The catalogue jobs.  Each module holds DataFrame-level functions (inputs in, result out)
and ``*_job(spark, tables_dir)`` entry points that read the staged tables from a catalogue
folder and run one job end to end."""
