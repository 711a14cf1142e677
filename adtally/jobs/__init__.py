"""Batch jobs that read input paths and write an output directory. Run them with ``python -m adtally``.

All jobs follow three rules:

* Output is published atomically and must not overlap an input path.
* An existing output is an error unless ``replace`` is set.
* Malformed input lines are quarantined in ``<output>/_rejected`` with their file name and rejection
  reason. With ``strict``, the first malformed line fails the job instead, and nothing is published.

Jobs whose text output cannot distinguish null from its placeholder also return the rows they wrote.
"""
