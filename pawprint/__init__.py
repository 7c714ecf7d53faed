"""pawprint: find a pet-owner audience in large tables of video comments with Spark.

The library is organised as
  sources    reading the comment feed, export files, profiles and surveys
  functions  column expressions (tokens, labels, ids, days) shared by every job
  operators  DataFrame -> DataFrame building blocks (labels, audiences, terms,
             sampling, evaluation, features, models, approximate counts)
  plans      jobs over whole tables: take a table folder, return a DataFrame
  streaming  the same current-state jobs kept up to date from a feed stream
"""
