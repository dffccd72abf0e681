"""DataFrame -> DataFrame operators of the forecasting job."""
