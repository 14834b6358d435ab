"""Jobs for yearly time series: preprocessing, forecasting and evaluation."""
