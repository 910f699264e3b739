"""Financial calculations: fees, settlement and currency conversion."""
