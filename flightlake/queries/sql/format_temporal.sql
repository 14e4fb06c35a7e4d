SELECT * REPLACE (CAST(built AS VARCHAR) AS built) FROM aircraft
