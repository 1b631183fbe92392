"""Risk, style and return forecasting models.

Every model is fitted from aggregates computed on the executors. The size of the problem solved on
the driver depends on the number of characteristics or time periods, never on the number of stocks.
"""
