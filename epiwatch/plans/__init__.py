"""Jobs over a folder of source tables.

* ``reports`` one lazy DataFrame per question, nothing written
* ``stages``  ingestion, cleaning, exports and merges that store their output
"""
