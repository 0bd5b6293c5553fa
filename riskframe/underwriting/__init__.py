"""Application features and labels for predicting early claims at underwriting.

An application is one insured life on the latest valid version of a proposal. Functions named
``with_...`` add columns to an applications DataFrame and preserve its rows unless noted otherwise.
"""
