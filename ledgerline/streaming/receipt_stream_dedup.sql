-- After the whole feed: one row per receipt document.
SELECT DISTINCT ON (rdocnum) chdrnum, ttmprcno, rdocnum, origamt, datime FROM receipts
