"""Report and analysis plans over the catalogue tables.

Every plan is a function of :class:`lotwatch.Tables` (and :class:`lotwatch.AlertParams`
where it depends on the run) returning a lazy DataFrame. The ``*_SQL`` constants beside
each plan state the same result in DuckDB SQL over the tables registered as views; the
test-suite compares the two.
"""
