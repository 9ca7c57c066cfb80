"""DataFrame -> DataFrame analyses built from Spark's own expressions.

* ``cleaning``   null audit, filling, alias renaming, preferred-row dedupe, quarantine
* ``profile``    column listing and row counts of a catalogue of tables
* ``metrics``    row-level rates, classes and point lists
* ``summaries``  grouped totals, shares, weekly and monthly figures
* ``ranking``    top-k lists, per-group ranks, single answers
* ``timeseries`` series, day-on-day changes, rolling means, peaks
* ``reconcile``  comparing the snapshot with the second source and the panel
* ``snapshot``   deriving the latest-day snapshot from the panel
* ``approx``     sketch-based distinct counts and quantiles, heavy states
* ``geo``        weighted geographic clustering
* ``models``     growth-curve fits and short-term forecasts
* ``spread``     reproduction numbers, outliers in growth, phases of an epidemic
* ``curves``     the nearest case curve of every place under time warping
* ``nearby``     cases around a county, outbreaks across neighbouring counties
* ``revisions``  totals as they were known on each publication day
* ``directory``  one identity for places that sources spell differently
* ``graph``      connected components
"""
