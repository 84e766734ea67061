"""Named queries. Each takes a session and a data folder, and returns one table.

A query that needs a stream or a written table runs the real job, on the captured topic and in a fresh folder
under the session's shared checkpoint folder, and returns what the job stored. Beside a query may lie a
``.sql`` file that defines the same result in plain DuckDB SQL; the tests hold the two against each other.
"""
