"""marketlab: market-data analytics as composable Spark DataFrame jobs.

Three families of jobs live here:

* tick quality - raw tick lines are parsed, scrubbed into signal and noise,
  turned into time-scaled returns and tested for normality;
* bars - trade prints become regular time bars with an as-of price, trade
  counts, bar volume, an exponentially smoothed price and a smoothed VWAP;
* sentiment - social posts are tagged with companies, labelled with returns,
  scored against a word lexicon and used to fit a linear return model.

Every job is a function from DataFrames to DataFrames; the ``plans`` package
wires them into whole jobs that read a folder of tables.
"""

__all__ = ["session"]
